"""Jobs over fetched feed pages, XML pages and message topics."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hanok.operators import cleaning, feed, messages, summaries
from hanok.plans.records import cleaned
from hanok.plans.sql import TYPED_CTE, summary_select, typed_select
from hanok.schema import CLEAN_COLUMNS, CLEAN_RECORD, RAW_FIELDS
from hanok.sinks.files import parquet_overwrite, read_clean_table, read_if_exists, store_clean_table
from hanok.sinks.feed_state import feed_state
from hanok.sinks.messages import publish
from hanok.sinks.storage import remove_run_dir, run_dir
from hanok.sources import feed as feed_source
from hanok.sources import messages as message_source
from hanok.sources.paged_feed import fetch_feed_pages
from hanok.sources.tables import deal_records, read_table
from hanok.sources.xml import xml_feed_scan as _xml_scan

PAGE_SIZE = 1000


def classified_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.classify_pages(read_table(spark, data_dir, "feed_pages"))


def fetched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record rows of valid fetches, with the fetch time kept for ordering."""
    return feed_source.envelope_rows(classified_pages(spark, data_dir), ("page_id", "snapshot_id", "fetched_at"))


def json_envelope_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record rows of every valid fetch; invalid fetches go to a quarantine table."""
    out = run_dir(spark, "json_envelope_rows")
    classified = classified_pages(spark, data_dir)
    parquet_overwrite(feed_source.quarantine(classified), f"{out}/quarantine")
    return feed_source.envelope_rows(classified)


def feed_page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed, retried and missing fetches per snapshot; snapshots with gaps are flagged in a table."""
    out = run_dir(spark, "feed_page_validation")
    checked = feed.feed_page_validation(classified_pages(spark, data_dir))
    parquet_overwrite(checked, f"{out}/pages")
    stored = spark.read.parquet(f"{out}/pages")
    parquet_overwrite(feed.snapshots_with_gaps(stored), f"{out}/snapshots_with_gaps")
    return stored


def apply_snapshots(rows: DataFrame, state_path: str) -> DataFrame:
    """Take fetched record rows into the current-state table at ``state_path`` and return that table.

    Fetches already listed in the applied log are skipped; the others are
    added as changes (the newest fetch of a ``row_id`` counts) and then logged.
    So running the job again changes nothing, pages of a known snapshot that
    land later are still taken in, and a run that stops halfway is made good by the next.
    """
    spark = rows.sparkSession
    log_path = f"{state_path}/_applied"
    applied = read_if_exists(spark, log_path)
    if applied is not None:
        rows = rows.join(applied.select("page_id"), "page_id", "left_anti")
    table = feed_state(f"{state_path}/records")
    table.append(feed.state_rows(rows), table.last_batch(spark) + 1)
    new = rows.select("snapshot_id", "page_id").distinct().withColumn("applied_at", F.current_timestamp())
    new.write.mode("append").parquet(log_path)
    table.compact(spark, every=8)
    return table.current(spark)


def current_records(spark: SparkSession, data_dir: str, state_path: str) -> DataFrame:
    stored = apply_snapshots(fetched_rows(spark, data_dir), state_path)
    return stored.select("row_id", "snapshot_id", "page_id", *RAW_FIELDS)


def feed_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of the feed: one record per position, from its newest fetch."""
    return current_records(spark, data_dir, f"{run_dir(spark, 'feed_snapshot_merge')}/state")


def snapshot_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose fields changed between consecutive snapshots that fetched them."""
    return feed.snapshot_change_report(fetched_rows(spark, data_dir))


def feed_ingest(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The scheduled ingest, writing under ``out``; a later run takes in the pages landed since.

    Parses page bodies with the fixed 11-field schema, quarantines invalid
    fetches, keeps each position's newest record, cleans, stores the cleaned
    records by filing year and stores the price summary, which it returns.
    """
    classified = classified_pages(spark, data_dir)
    parquet_overwrite(feed_source.quarantine(classified), f"{out}/quarantine")
    rows = feed_source.envelope_rows(classified, ("page_id", "snapshot_id", "fetched_at"))
    current = apply_snapshots(rows, f"{out}/state")
    store_clean_table(cleaning.clean_transactions(current), f"{out}/clean_transactions")
    clean = read_clean_table(spark, f"{out}/clean_transactions")
    parquet_overwrite(summaries.price_by_usage(clean), f"{out}/price_by_usage")
    return spark.read.parquet(f"{out}/price_by_usage")


def feed_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price summary per building use of the newest feed records, after storing them cleaned."""
    return feed_ingest(spark, data_dir, run_dir(spark, "feed_ingest_summary"))


def refresh_from_feed(
    spark: SparkSession,
    base_url: str,
    end: int,
    out: str,
    service_key: str = "",
    start: int = 1,
    page_size: int = PAGE_SIZE,
    retries: int = 3,
    topic: str | None = None,
    topic_format: str = "parquet",
    topic_options: dict | None = None,
    ranges: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """The scheduled refresh: fetch feed positions ``start``..``end``, then replace the tables under ``out``.

    * ``feed_pages.parquet``: the pages as served, which ``feed_ingest`` reads with ``out`` as its data folder;
    * ``clean_transactions``: the records of these pages, cleaned, by filing year;
    * ``price_by_usage``: their price summary.

    Each page also goes out as a message, to ``topic`` or to the folder ``out/topic``.
    Pages are fetched to a folder of this run first.  A page that still fails
    after its retries fails the run before any table has changed.  On a feed with gaps,
    ``ranges`` are the positions that it serves, each beginning whole pages after ``start``.  Returns one
    row per page: the requested positions, its records and how many of them the cleaned table holds.
    """
    fetched = run_dir(spark, "refresh_from_feed")
    snapshot_id = time.time_ns() // 1_000_000
    pages = fetch_feed_pages(spark, base_url, end, snapshot_id, service_key, start, page_size, retries, ranges=ranges)
    pages.write.parquet(fetched)
    parquet_overwrite(spark.read.parquet(fetched), f"{out}/feed_pages.parquet")
    remove_run_dir(spark, fetched)

    landed = feed_source.classify_pages(read_table(spark, out, "feed_pages"))
    rows = feed_source.envelope_rows(landed).select("row_id", *RAW_FIELDS)
    store_clean_table(cleaning.clean_transactions(rows), f"{out}/clean_transactions")
    clean = read_clean_table(spark, f"{out}/clean_transactions")
    parquet_overwrite(summaries.price_by_usage(clean), f"{out}/price_by_usage")
    publish(messages.feed_message_publish(landed), topic or f"{out}/topic", topic_format, topic_options)

    first = (F.floor((F.col("row_id") - (start - 1)) / page_size) * page_size + start).alias("start_index")
    kept = clean.groupBy(first).agg(F.count("*").cast("int").alias("cleaned"))
    counted = landed.select("start_index", "end_index", F.size("_rows").alias("records")).join(kept, "start_index", "left")
    return counted.withColumn("cleaned", F.coalesce("cleaned", F.lit(0)))


def feed_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each successful fetch, unchanged, as one keyless message (to a file sink here)."""
    out = run_dir(spark, "feed_message_publish")
    msgs = messages.feed_message_publish(read_table(spark, data_dir, "feed_pages"))
    parquet_overwrite(msgs, f"{out}/outbox")
    stored = spark.read.parquet(f"{out}/outbox")
    publish(stored, f"{out}/topic")
    return stored


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landed records as keyless envelopes of 1,000 consecutive positions (to a file sink here)."""
    out = run_dir(spark, "message_publish")
    msgs = messages.message_publish(deal_records(spark, data_dir), PAGE_SIZE)
    parquet_overwrite(msgs, f"{out}/outbox")
    stored = spark.read.parquet(f"{out}/outbox")
    publish(stored, f"{out}/topic")
    return stored


def clean_table_year_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored cleaned table from the newest feed records, replacing only their years.

    The stored table is the cleaned landed records; the batch is the current
    feed state cleaned on its own.  The batch replaces the filing-year
    partitions it contains (NULL is a year of its own) and leaves the rest.
    """
    out = run_dir(spark, "clean_table_year_overwrite")
    path = f"{out}/clean_transactions"
    stored = cleaned(spark, data_dir).withColumn("source", F.lit("stored"))
    write_tagged(stored, path, only_present_years=False)
    current = current_records(spark, data_dir, f"{out}/state")
    batch = cleaning.clean_transactions(current).withColumn("source", F.lit("feed"))
    write_tagged(batch, path, only_present_years=True)
    return spark.read.schema(TAGGED_CLEAN).parquet(path).select("source", *CLEAN_COLUMNS)


def write_tagged(df: DataFrame, path: str, only_present_years: bool) -> None:
    parquet_overwrite(df.select("source", *CLEAN_COLUMNS), path, ("RCPT_YR",), only_present_years)


# A cleaned record tagged with where it came from ('stored' or 'feed').
TAGGED_CLEAN = T.StructType([T.StructField("source", T.StringType(), True), *CLEAN_RECORD.fields])


def xml_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the XML feed, one row per ``<row>`` element."""
    return _xml_scan(read_table(spark, data_dir, "xml_pages"))


def xml_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested year's XML records cleaned on their own, ``position`` in place of ``row_id``."""
    scan = _xml_scan(read_table(spark, data_dir, "xml_pages"))
    once = feed.newest_per_key(scan, ("year", "position"), [F.col("page_id").asc()])
    return cleaning.clean_transactions(
        once, keys=("year", "BLDG_NM", "CTRT_DAY"), order_key="position", carry=("year",)
    )


def xml_year_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the XML feed per requested year and store it by year under ``out``, replacing only the years read.

    Returns the whole stored table, years of earlier runs included.  By default ``out`` is a fresh folder.
    """
    out = out or run_dir(spark, "xml_year_ingest")
    cleaned_years = xml_cleaned(spark, data_dir)
    parquet_overwrite(cleaned_years, f"{out}/clean_by_year", ("year",), True)
    # The written schema keeps the year as text when it is read back from the folder names.
    stored = spark.read.schema(cleaned_years.schema).parquet(f"{out}/clean_by_year")
    return stored.select("year", "position", *CLEAN_COLUMNS[1:])


def xml_price_by_usage_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price summary per building use for each requested year of the XML feed."""
    return summaries.price_summary(xml_cleaned(spark, data_dir), ("year", "BLDG_USG"), with_deals=True)


def decoded_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = message_source.classify_messages(read_table(spark, data_dir, "topic_messages"))
    return message_source.decode_messages(classified)


def message_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the topic's messages, without the copies that producer retries sent."""
    kept = message_source.drop_retry_copies(read_table(spark, data_dir, "topic_messages"))
    decoded = message_source.decode_messages(message_source.classify_messages(kept))
    return decoded.drop("timestamp")


# --- DuckDB statements of the same results -------------------------------------------------

_FIELDS_FROM_E = ", ".join(f"json_extract_string(e, '$.{f}') AS {f}" for f in RAW_FIELDS)

FETCHED_ROWS_WITH = f"""WITH pg AS (
  SELECT *, http_status = 200 AND body IS NOT NULL AND json_valid(body) AS parses FROM feed_pages),
pv AS (
  SELECT *, parses AND coalesce(json_type(CASE WHEN parses THEN body ELSE '{{}}' END, '$.tbLnOpendataRtmsV.row') = 'ARRAY', false) AS valid
  FROM pg),
arr AS (
  SELECT page_id, snapshot_id, fetched_at, start_index,
         CAST(json_extract(CASE WHEN valid THEN body ELSE '{{"tbLnOpendataRtmsV":{{"row":[]}}}}' END,
                           '$.tbLnOpendataRtmsV.row') AS JSON[]) AS lst
  FROM pv WHERE valid),
el AS (SELECT page_id, snapshot_id, fetched_at, start_index, pos, lst[pos + 1] AS e
       FROM (SELECT *, unnest(range(len(lst))) AS pos FROM arr)),
rows AS (
  SELECT page_id, snapshot_id, fetched_at, CAST(pos AS INTEGER) AS pos, start_index - 1 + pos AS row_id, {_FIELDS_FROM_E}
  FROM el)"""

_FIELD_LIST = ", ".join(RAW_FIELDS)

JSON_ENVELOPE_ROWS_SQL = f"{FETCHED_ROWS_WITH} SELECT page_id, snapshot_id, pos, row_id, {_FIELD_LIST} FROM rows"

FEED_PAGE_VALIDATION_SQL = f"""{FETCHED_ROWS_WITH},
cnt AS (SELECT page_id, count(*) AS n FROM rows GROUP BY page_id),
f AS (SELECT pv.*, coalesce(cnt.n, 0) AS n FROM pv LEFT JOIN cnt USING (page_id)),
g AS (
  SELECT snapshot_id, start_index, CAST(count(*) AS INTEGER) AS fetches,
         CAST(count(*) FILTER (WHERE NOT valid) AS INTEGER) AS failed, bool_or(valid) AS ok,
         arg_max(n, (fetched_at, page_id)) FILTER (WHERE valid) AS records,
         arg_max(end_index, (fetched_at, page_id)) FILTER (WHERE valid) AS end_index
  FROM f GROUP BY snapshot_id, start_index)
SELECT snapshot_id, start_index, fetches, failed, ok, CAST(records AS INTEGER) AS records,
       records < end_index - start_index + 1 AS short
FROM g"""

_MERGE_WITH = f"""{FETCHED_ROWS_WITH},
merged AS (SELECT * FROM rows QUALIFY row_number() OVER (
  PARTITION BY row_id ORDER BY snapshot_id DESC, fetched_at DESC, page_id DESC) = 1)"""

FEED_SNAPSHOT_MERGE_SQL = f"{_MERGE_WITH} SELECT row_id, snapshot_id, page_id, {_FIELD_LIST} FROM merged"

SNAPSHOT_CHANGE_REPORT_SQL = f"""{FETCHED_ROWS_WITH},
s AS (SELECT * FROM rows QUALIFY row_number() OVER (
  PARTITION BY snapshot_id, row_id ORDER BY fetched_at DESC, page_id DESC) = 1),
l AS (SELECT *, lag(snapshot_id) OVER w AS previous_snapshot_id,
  {", ".join(f"lag({f}) OVER w AS p_{f}" for f in RAW_FIELDS)}
  FROM s WINDOW w AS (PARTITION BY row_id ORDER BY snapshot_id)),
c AS (SELECT row_id, snapshot_id, previous_snapshot_id,
  list_filter([{", ".join(f"CASE WHEN {f} IS DISTINCT FROM p_{f} THEN '{f}' END" for f in RAW_FIELDS)}],
              lambda x: x IS NOT NULL) AS changed
  FROM l WHERE previous_snapshot_id IS NOT NULL)
SELECT * FROM c WHERE len(changed) > 0"""

FEED_CLEAN_WITH = f"""{_MERGE_WITH},
ftyped AS ({typed_select('merged')}),
fdedup AS (SELECT * FROM ftyped QUALIFY row_number() OVER (PARTITION BY BLDG_NM, CTRT_DAY ORDER BY row_id) = 1),
fclean AS (SELECT * FROM fdedup WHERE FLR IS NOT NULL AND FLR <> -1 AND BLDG_NM IS NOT NULL)"""

FEED_INGEST_SUMMARY_SQL = f"{FEED_CLEAN_WITH} {summary_select('BLDG_USG')} FROM fclean GROUP BY BLDG_USG"

CLEAN_TABLE_YEAR_OVERWRITE_SQL = f"""{FEED_CLEAN_WITH},
{TYPED_CTE},
dedup AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY BLDG_NM, CTRT_DAY ORDER BY row_id) = 1),
clean AS (SELECT * FROM dedup WHERE FLR IS NOT NULL AND FLR <> -1 AND BLDG_NM IS NOT NULL)
SELECT 'stored' AS source, * FROM clean
WHERE NOT EXISTS (SELECT 1 FROM fclean WHERE fclean.RCPT_YR IS NOT DISTINCT FROM clean.RCPT_YR)
UNION ALL SELECT 'feed', * FROM fclean"""

FEED_MESSAGE_PUBLISH_SQL = """SELECT page_id, CAST(NULL AS BLOB) AS key, encode(body) AS value FROM feed_pages
WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)"""


def _xml_field(f: str) -> str:
    text = f"regexp_extract(r, '(?s)<{f}>(.*?)</{f}>', 1)"
    decoded = (
        f"replace(replace(replace(replace(replace({text}, '&lt;', '<'), '&gt;', '>'), "
        f"'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')"
    )
    return (
        f"CASE WHEN regexp_matches(r, '<{f}>') THEN {decoded} "
        f"WHEN regexp_matches(r, '<{f}\\s*/>') THEN '' END AS {f}"
    )


XML_FEED_SCAN_SQL = f"""WITH x AS (
  SELECT page_id, year, start_index, regexp_extract_all(body, '(?s)<row>(.*?)</row>', 1) AS rs FROM xml_pages),
e AS (SELECT page_id, year, start_index, pos, rs[pos + 1] AS r FROM (SELECT *, unnest(range(len(rs))) AS pos FROM x))
SELECT page_id, year, CAST(pos AS INTEGER) AS pos, start_index + pos AS position,
  {", ".join(_xml_field(f) for f in RAW_FIELDS)}
FROM e"""

_XML_CLEAN_WITH = f"""WITH scan AS ({XML_FEED_SCAN_SQL}),
once AS (SELECT * FROM scan QUALIFY row_number() OVER (PARTITION BY year, position ORDER BY page_id) = 1),
xtyped AS ({typed_select('once', 'year, position')}),
xdedup AS (SELECT * FROM xtyped QUALIFY row_number() OVER (PARTITION BY year, BLDG_NM, CTRT_DAY ORDER BY position) = 1),
xclean AS (SELECT * FROM xdedup WHERE FLR IS NOT NULL AND FLR <> -1 AND BLDG_NM IS NOT NULL)"""

XML_YEAR_INGEST_SQL = f"{_XML_CLEAN_WITH} SELECT * FROM xclean"

XML_PRICE_BY_USAGE_YEAR_SQL = f"{_XML_CLEAN_WITH} {summary_select('year, BLDG_USG', True)} FROM xclean GROUP BY year, BLDG_USG"


def _topic_rows_with(source: str) -> str:
    return f"""WITH m AS (SELECT partition, "offset", timestamp, try(decode(value)) AS txt FROM {source}),
mv AS (SELECT *, txt IS NOT NULL AND json_valid(txt) AS parses FROM m),
mk AS (SELECT *, parses AND coalesce(json_type(CASE WHEN parses THEN txt ELSE '{{}}' END, '$.tbLnOpendataRtmsV.row') = 'ARRAY', false) AS valid
       FROM mv),
arr AS (SELECT partition, "offset", timestamp,
          CAST(json_extract(CASE WHEN valid THEN txt ELSE '{{"tbLnOpendataRtmsV":{{"row":[]}}}}' END,
                            '$.tbLnOpendataRtmsV.row') AS JSON[]) AS lst
        FROM mk WHERE valid),
el AS (SELECT partition, "offset", timestamp, pos, lst[pos + 1] AS e
       FROM (SELECT *, unnest(range(len(lst))) AS pos FROM arr))
SELECT partition, "offset", timestamp, CAST(pos AS INTEGER) AS pos, {_FIELDS_FROM_E} FROM el"""


DECODED_TOPIC_SQL = _topic_rows_with("topic_messages")

MESSAGE_RECORD_DEDUP_SQL = f"""WITH kept_messages AS (
  SELECT * FROM topic_messages a WHERE NOT EXISTS (
    SELECT 1 FROM topic_messages b
    WHERE b.value = a.value AND b.timestamp >= a.timestamp - INTERVAL 10 MINUTE
      AND (b.timestamp < a.timestamp OR (b.timestamp = a.timestamp AND (b.partition < a.partition
           OR (b.partition = a.partition AND b."offset" < a."offset"))))))
SELECT * EXCLUDE (timestamp) FROM ({_topic_rows_with('kept_messages')})"""
