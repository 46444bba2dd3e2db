"""Command-line entry point for the scheduled jobs.

    python -m hanok feed-ingest --data DIR --out DIR
    python -m hanok fetch-feed --feed URL --end 100000 --out DIR --key-variable FEED_KEY
    python -m hanok publish-pages --data DIR --target TOPIC --format kafka --option kafka.bootstrap.servers=HOST:9092
    python -m hanok stream ingest-topic --source TOPIC --format kafka --option kafka.bootstrap.servers=HOST:9092 \\
        --out DIR --checkpoint DIR

Add ``--master local[*]`` to run outside ``spark-submit``, and ``--help`` to a job for its options.

``--data`` is the folder of landed tables (one Parquet table per name) and
``--out`` the folder the job writes; both should be on storage every
executor can reach.  Jobs replace what earlier runs left under ``--out``, but
for ``feed-ingest`` and ``ingest-xml``, which add to it.  The session comes from
``spark-submit`` settings.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from hanok.operators.messages import feed_message_publish
from hanok.plans import dashboard, feed, model, records, schedule, summaries
from hanok.sinks.files import parquet_overwrite
from hanok.sinks.messages import publish
from hanok.sources.predictions import json_records_scan
from hanok.sources.tables import read_table
from hanok.streaming import jobs as stream_jobs
from hanok.streaming.sources import read_stream


def _answer_requests(spark, data_dir, out):
    answers = dashboard.lookup_request_answer(spark, data_dir)
    parquet_overwrite(answers, f"{out}/answers")
    return spark.read.parquet(f"{out}/answers")


JOBS = {
    "feed-ingest": feed.feed_ingest,
    "model-publish": model.model_publish,
    "dashboard-refresh": dashboard.refresh_dashboard,
    "answer-requests": _answer_requests,
    "clean-records": records.clean_transactions,
    "export-predictions": dashboard.json_export,
    "ingest-xml": feed.xml_year_ingest,
    "market-report": summaries.market_report_refresh,
    "price-new-sales": model.new_sale_pricing,
    "schedule": schedule.run_schedule,
}


STREAMS = {
    "consume-messages": stream_jobs.consume_messages,
    "count-runs": stream_jobs.count_runs,
    "ingest-pages": stream_jobs.ingest_feed_pages,
    "ingest-topic": stream_jobs.ingest_topic,
    "feed-upsert": stream_jobs.upsert_feed_state,
    "clean-records": stream_jobs.clean_records,
    "usage-summary": stream_jobs.usage_summary,
    "price-refresh": stream_jobs.price_refresh,
    "model-refresh": stream_jobs.model_refresh,
}


def _session(name: str, master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName(f"hanok {name}")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _add_connector(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--format", default="parquet", help="kafka for a topic, else a file format")
    parser.add_argument(
        "--option", action="append", default=[], metavar="NAME=VALUE", help="option of the format, may be repeated"
    )


def _options(given: list[str]) -> dict[str, str]:
    return dict(option.split("=", 1) for option in given)


def _fetch_feed(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="hanok fetch-feed")
    parser.add_argument("--feed", required=True, help="address of the feed, up to the service key")
    parser.add_argument("--start", type=int, default=1, help="first feed position, counted from 1")
    parser.add_argument("--end", type=int, required=True, help="last feed position")
    parser.add_argument("--out", required=True)
    parser.add_argument("--key-variable", default="", help="environment variable that holds the service key")
    parser.add_argument("--retries", type=int, default=3)
    parser.add_argument("--topic", help="where each page is published; a folder under --out by default")
    _add_connector(parser)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    key = os.environ[args.key_variable] if args.key_variable else ""
    pages = feed.refresh_from_feed(
        _session("fetch-feed", args.master), args.feed, args.end, args.out.rstrip("/"), key, args.start,
        retries=args.retries, topic=args.topic, topic_format=args.format, topic_options=_options(args.option),
    )
    print(f"fetch-feed: {pages.count()} pages under {args.out}")


def _publish_pages(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="hanok publish-pages")
    parser.add_argument("--data", required=True, help="folder of landed Parquet tables")
    parser.add_argument("--target", required=True, help="topic, or folder for a file format")
    _add_connector(parser)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    pages = read_table(_session("publish-pages", args.master), args.data, "feed_pages")
    publish(feed_message_publish(pages), args.target, args.format, _options(args.option))


def _run_stream(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="hanok stream")
    parser.add_argument("job", choices=sorted([*STREAMS, "answer-lookups", "relay-topic"]))
    parser.add_argument("--source", required=True, help="landed folder or file to follow, or a topic")
    _add_connector(parser)
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--every", default="1 second", help="processing-time trigger interval")
    parser.add_argument("--once", action="store_true", help="consume what is there, then stop")
    parser.add_argument("--target", default="", help="topic or folder that relay-topic sends to; by default under --out")
    parser.add_argument("--target-format", default="parquet", help="kafka for a topic, else a file format")
    parser.add_argument("--target-option", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--runs", help="output folder of count-runs, for answer-lookups")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = _session(f"stream {args.job}", args.master)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    stream = read_stream(spark, args.source, args.format, _options(args.option))
    out = args.out.rstrip("/")
    if args.job == "answer-lookups":
        if not args.runs:
            parser.error("answer-lookups needs --runs")
        query = stream_jobs.answer_lookups(stream, args.runs.rstrip("/"), out, args.checkpoint, trigger)
    elif args.job == "relay-topic":
        target = args.target, args.target_format, _options(args.target_option)
        query = stream_jobs.relay_topic(stream, out, args.checkpoint, trigger, *target)
    else:
        if args.job == "count-runs":
            stream = json_records_scan(stream)
        query = STREAMS[args.job](stream, out, args.checkpoint, trigger)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    own_options = {"stream": _run_stream, "fetch-feed": _fetch_feed, "publish-pages": _publish_pages}
    if argv and argv[0] in own_options:
        own_options[argv[0]](argv[1:])
        return
    parser = argparse.ArgumentParser(prog="hanok", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder of landed Parquet tables")
    parser.add_argument("--out", required=True, help="folder the job writes")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    args = parser.parse_args(argv)
    spark = _session(args.job, args.master)
    result = JOBS[args.job](spark, args.data, args.out.rstrip("/"))
    print(f"{args.job}: {result.count()} result rows under {args.out}")


if __name__ == "__main__":
    main()
