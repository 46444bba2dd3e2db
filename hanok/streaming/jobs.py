"""Streaming jobs built on ``foreachBatch``.

Each job lands one micro-batch with the batch operators of this package.
Outputs keyed by the micro-batch id are replaced on replay, keyed tables take
only the keys that a batch changes, and per-snapshot results are recomputed
from everything landed for the snapshots a batch touched.

Cleaning keeps the earliest record of each building and contract day in
Spark's streaming state, so a batch reads and writes no other keys.  The number
of state partitions is ``spark.sql.shuffle.partitions`` at a job's first start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hanok.operators import cleaning, feed, lookup, model, summaries
from hanok.schema import CLEAN_RECORD, RAW_FIELDS
from hanok.sinks import storage
from hanok.sinks.changes import ChangeTable
from hanok.sinks.feed_state import feed_state
from hanok.sinks.files import read_if_exists, replace_partitions
from hanok.sinks.messages import publish
from hanok.sources import feed as feed_source
from hanok.sources import messages as message_source

BATCH = "_batch"
# Batches of changes that readers of a keyed table merge before a new base is written.
COMPACT_EVERY = 20

ADAPTIVE = "spark.sql.adaptive.enabled"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# The cleaned record of a topic, with its place in the topic instead of a feed position.
TOPIC_ORDER = ("timestamp", "partition", "offset", "pos")
TOPIC_RECORD = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        *CLEAN_RECORD.fields[1:],
        T.StructField("rejected", T.StringType()),
    ]
)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``_batch=<id>``, replacing that batch's earlier attempt."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    df = read_if_exists(spark, path)
    return None if df is None else df.drop(BATCH)


def _start(stream: DataFrame, fn, checkpoint: str, trigger: dict, name: str, mode: str = "append") -> StreamingQuery:
    """Start a query whose batches use adaptive execution if the session does.

    Spark turns it off for streams.  Without it a ``rebalance`` hint does nothing,
    so every task of a batch would write a file for each partition value it meets.
    """
    adaptive = stream.sparkSession.conf.get(ADAPTIVE)

    def batch(df: DataFrame, batch_id: int) -> None:
        conf = df.sparkSession.conf
        before = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, adaptive)
        try:
            fn(df, batch_id)
        finally:
            conf.set(ADAPTIVE, before)

    writer = stream.writeStream.queryName(name).outputMode(mode).foreachBatch(batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _start_stateful(stream: DataFrame, fn, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    """Start a query that keeps its state in RocksDB, on disk, unless the session names another store.

    A query takes the setting over when it starts, so the session's own is put back.
    """
    conf = stream.sparkSession.conf
    if STATE_STORE in conf.getAll:
        return _start(stream, fn, checkpoint, trigger, name, "update")
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return _start(stream, fn, checkpoint, trigger, name, "update")
    finally:
        conf.unset(STATE_STORE)


def consume_messages(stream: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Decode topic messages into raw records; invalid messages go to ``out/quarantine``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        classified = message_source.classify_messages(df)
        write_batch(message_source.decode_messages(classified), f"{out}/records", batch_id)
        write_batch(message_source.message_quarantine(classified), f"{out}/quarantine", batch_id)

    return _start(stream, batch, checkpoint, trigger, "consume_messages")


def relay_topic(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict, target: str = "", fmt: str = "parquet", options: dict | None = None
) -> StreamingQuery:
    """Forward valid messages, key and value unchanged, to another topic; invalid ones go to ``out/quarantine``.

    Without a ``target`` the messages go to ``out/forwarded``, with the topic,
    partition and offset they came from and their number of records; a repeated
    batch replaces its files.  A broker keeps what a batch sent before it failed,
    so readers of a topic may see messages twice, as after any producer's retry.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        classified = message_source.classify_messages(df)
        write_batch(message_source.message_quarantine(classified), f"{out}/quarantine", batch_id)
        valid = classified.where("valid")
        if target:
            publish(valid, target, fmt, options, mode="append")
        else:
            sent = valid.select("topic", "partition", "offset", F.size("_rows").alias("records"), "key", "value")
            write_batch(sent, f"{out}/forwarded", batch_id)

    return _start(stream, batch, checkpoint, trigger, "relay_topic")


def ingest_feed_pages(stream: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Land fetched pages as record rows (``out/records``); invalid fetches go to ``out/quarantine``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        classified = feed_source.classify_pages(df)
        write_batch(feed_source.envelope_rows(classified), f"{out}/records", batch_id)
        write_batch(feed_source.quarantine(classified), f"{out}/quarantine", batch_id)

    return _start(stream, batch, checkpoint, trigger, "ingest_feed_pages")


def upsert_feed_state(stream: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep the current record of every feed position (read it with ``feed_state(f"{out}/records")``).

    The newest fetch wins by (snapshot, fetch time, page), whatever order the
    fetches arrive in, so a late older fetch never replaces a newer one.
    """
    table = feed_state(f"{out}/records")

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = feed_source.envelope_rows(feed_source.classify_pages(df), ("page_id", "snapshot_id", "fetched_at"))
        table.append(feed.state_rows(rows), batch_id)
        table.compact(df.sparkSession, COMPACT_EVERY)

    return _start(stream, batch, checkpoint, trigger, "upsert_feed_state")


def new_survivors(typed: DataFrame, order: Sequence[str], keys: Sequence[str] = cleaning.DEDUP_KEYS) -> DataFrame:
    """Of a stream of typed records, those that a batch makes the earliest of their key.

    The earliest record per key under ``order`` is a streaming minimum: combined
    within each task before the shuffle, then with the state.  Each record
    carries the time of its batch, so a key whose earliest record is an old
    one gives no row, also when copies of that record arrive again.
    """
    rest = [c for c in typed.columns if c not in (*keys, *order)]
    arriving = typed.withColumn("_arrived", F.current_timestamp())
    earliest = arriving.groupBy(*keys).agg(F.min(F.struct(*order, *rest, "_arrived")).alias("_first"))
    changed = earliest.where(F.col("_first._arrived") == F.current_timestamp())
    return changed.select(*keys, "_first.*").drop("_arrived")


# What cleaning leaves out after the dedup, as a condition on stored records.
KEPT = f"FLR <> {cleaning.EXCLUDED_FLOOR} AND BLDG_NM IS NOT NULL"


def clean_table(out: str) -> ChangeTable:
    """The cleaned records that ``clean_records`` and ``usage_summary`` keep under ``out``, by filing year."""
    return ChangeTable(f"{out}/clean", CLEAN_RECORD, cleaning.DEDUP_KEYS, "RCPT_YR", keep=KEPT)


def topic_table(out: str) -> ChangeTable:
    """The cleaned records that ``ingest_topic`` keeps under ``out``, by filing year."""
    keys = (*cleaning.DEDUP_KEYS, "rejected")
    return ChangeTable(f"{out}/clean", TOPIC_RECORD, keys, "RCPT_YR", keep=f"rejected IS NULL AND {KEPT}")


def clean_records(stream: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep ``clean_table(out)`` equal to the batch cleaning of every record landed so far.

    A batch writes only the keys whose earliest record it changes; such a row
    replaces the one stored for its key, or removes it if cleaning leaves the new one out.
    """
    table = clean_table(out)

    def batch(df: DataFrame, batch_id: int) -> None:
        table.append(df, batch_id)
        table.compact(df.sparkSession, COMPACT_EVERY)

    survivors = new_survivors(cleaning.cast_numeric_columns(stream), ("row_id",))
    return _start_stateful(survivors, batch, checkpoint, trigger, "clean_records")


def usage_summary(stream: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Clean records as ``clean_records`` does and store the price summary per building use after every batch."""
    table = clean_table(out)

    def batch(df: DataFrame, batch_id: int) -> None:
        table.append(df, batch_id)
        table.compact(df.sparkSession, COMPACT_EVERY)
        summary = summaries.price_by_usage(table.current(df.sparkSession))
        summary.write.mode("overwrite").parquet(f"{out}/summary")

    survivors = new_survivors(cleaning.cast_numeric_columns(stream), ("row_id",))
    return _start_stateful(survivors, batch, checkpoint, trigger, "usage_summary")


def ingest_topic(stream: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep ``topic_table(out)`` equal to the cleaning of all messages at once, in whatever order they arrive.

    Of the records of a building and contract day the one sent first counts, by
    (timestamp, partition, offset, position in the message), so a copy that a
    producer sends again changes nothing.  Invalid messages go to
    ``out/quarantine``; each passes the state as a key of its own, which lets one
    query read the topic once for both outputs.
    """
    table = topic_table(out)

    def batch(df: DataFrame, batch_id: int) -> None:
        table.append(df, batch_id)
        invalid = table.batch_rows(df.sparkSession, batch_id).where("rejected IS NOT NULL")
        topic = F.substring_index("rejected", "/", 1).alias("topic")
        write_batch(invalid.select(topic, "partition", "offset", "timestamp"), f"{out}/quarantine", batch_id)
        table.compact(df.sparkSession, COMPACT_EVERY)

    messages = message_source.classify_messages(stream)
    rejected = F.when(~F.col("valid"), F.format_string("%s/%d/%d", "topic", "partition", "offset")).alias("rejected")
    records = messages.select(*TOPIC_ORDER[:3], rejected, F.posexplode_outer("_rows").alias("pos", "_rec"))
    records = records.where("pos IS NOT NULL OR rejected IS NOT NULL")
    records = records.select(*TOPIC_ORDER, "rejected", *[F.col(f"_rec.{f}").alias(f) for f in RAW_FIELDS])
    typed = records.withColumns(cleaning.typed_columns())
    survivors = new_survivors(typed, TOPIC_ORDER, (*cleaning.DEDUP_KEYS, "rejected"))
    return _start_stateful(survivors, batch, checkpoint, trigger, "ingest_topic")


def _land_snapshot_rows(df: DataFrame, out: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Land a batch's record rows by snapshot and batch.

    Returns the snapshot ids that the batch touched, and all landed rows of these snapshots.
    """
    rows = feed_source.envelope_rows(feed_source.classify_pages(df), ("page_id", "snapshot_id", "fetched_at"))
    (
        rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .hint("rebalance", "snapshot_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_id", BATCH)
        .parquet(f"{out}/landed")
    )
    touched = df.select("snapshot_id").distinct()
    # Nothing is landed while every fetch has failed, so the schema is given.
    landed = df.sparkSession.read.schema(rows.schema).parquet(f"{out}/landed")
    return touched, landed.join(touched, "snapshot_id", "left_semi")


def _snapshot_clean(landed: DataFrame) -> DataFrame:
    """Each snapshot's records (newest fetch per position) cleaned on their own."""
    records = feed.snapshot_records(landed)
    return cleaning.clean_transactions(
        records, keys=("snapshot_id", *cleaning.DEDUP_KEYS), carry=("snapshot_id",)
    )


def price_refresh(stream: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Summarise each fetched snapshot by itself (``out/summary``), replacing it when recomputed."""

    def batch(df: DataFrame, batch_id: int) -> None:
        touched, landed = _land_snapshot_rows(df, out, batch_id)
        summary = summaries.price_summary(_snapshot_clean(landed), ("snapshot_id", "BLDG_USG"))
        replace_partitions(storage.checkpoint(summary), f"{out}/summary", "snapshot_id", touched)

    return _start(stream, batch, checkpoint, trigger, "price_refresh")


def model_refresh(stream: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Refit the price model on each snapshot as it arrives (``out/coefficients``)."""

    def batch(df: DataFrame, batch_id: int) -> None:
        touched, landed = _land_snapshot_rows(df, out, batch_id)
        train = model.assemble_features(_snapshot_clean(landed), keep=("snapshot_id",))
        coefs = model.fit_by_group(train, ("snapshot_id",), min_rows=2, require_feature_variance=False)
        replace_partitions(storage.checkpoint(coefs), f"{out}/coefficients", "snapshot_id", touched)

    return _start(stream, batch, checkpoint, trigger, "model_refresh")


def run_tables(out: str) -> tuple[ChangeTable, ChangeTable]:
    """What ``count_runs`` keeps under ``out``: the published runs, and per run its records by year and building name."""
    run = [T.StructField("run_id", T.LongType()), T.StructField("published_at", T.TimestampType())]
    counted = [T.StructField("year", T.StringType()), T.StructField("BLDG_NM", T.StringType()), T.StructField("_n", T.LongType())]
    runs = ChangeTable(f"{out}/runs", T.StructType([*run, T.StructField("part", T.IntegerType())]), ("run_id", "published_at"), "part")
    contents = ChangeTable(f"{out}/contents", T.StructType([*run, *counted]), ("run_id", "published_at", "year", "BLDG_NM"), "run_id")
    return runs, contents


def count_runs(stream: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Count the typed records of prediction runs as they are published, for ``answer_lookups`` to read.

    The counts are Spark's streaming state; a batch writes those of the runs it holds.
    """
    runs, contents = run_tables(out)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        contents.append(df, batch_id)
        published = contents.batch_rows(spark, batch_id).select("run_id", "published_at").distinct()
        runs.append(published.withColumn("part", F.lit(0)), batch_id)
        for table in (runs, contents):
            table.compact(spark, COMPACT_EVERY)

    return _start_stateful(lookup.run_contents(stream), batch, checkpoint, trigger, "count_runs")


def answer_lookups(stream: DataFrame, counted: str, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Answer requests as they arrive against the runs that ``count_runs`` keeps under ``counted``.

    Each request is answered against the run current at its own
    ``received_at``; there is no watermark, so no request is dropped as late.
    A batch reads the list of runs and the counts of those that its requests need.
    """
    runs, contents = run_tables(counted)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        asked = storage.checkpoint(lookup.requests_with_runs(df, runs.current(spark)))
        needed = [r.run_id for r in asked.where("run_id IS NOT NULL").select("run_id").distinct().collect()]
        found = contents.current(spark).where(F.col("run_id").isin(needed))
        write_batch(lookup.count_matches(asked, found), f"{out}/answers", batch_id)

    return _start(stream, batch, checkpoint, trigger, "answer_lookups")
