"""JSON feed pages: envelope parsing, record rows and the quarantine of failed fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hanok.functions.columns import one_json_value
from hanok.schema import JSON_ENVELOPE, RAW_FIELDS, SERVICE


def envelope_records(body: Column) -> Column:
    """The record array of a JSON envelope; NULL when the body is not such an envelope.

    Numbers in string fields keep their literal text, JSON null and missing
    keys give NULL, and other keys are ignored.  A body that is cut off, or
    goes on after the envelope, gives NULL.
    """
    return F.when(one_json_value(body), F.from_json(body, JSON_ENVELOPE)[SERVICE]["row"])


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``_rows`` (the record array), ``valid`` and a ``reason`` for invalid fetches.

    Only bodies without a record array are looked at again, to tell why.
    """
    is_json = F.json_object_keys("body").isNotNull() & one_json_value("body")
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("status "), F.col("http_status").cast("string")))
        .when(F.col("_rows").isNotNull(), F.lit(None))
        .when(F.col("body").isNull(), F.lit("no body"))
        .when(is_json, F.lit("no record array"))
        .otherwise(F.lit("not JSON"))
    )
    parsed = pages.withColumn("_rows", envelope_records(F.col("body")))
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def quarantine(classified: DataFrame) -> DataFrame:
    """Invalid fetches: page id, status and the reason they were set aside."""
    return classified.where(~F.col("valid")).select("page_id", F.col("http_status").alias("status"), "reason")


def envelope_rows(classified: DataFrame, keep: tuple[str, ...] = ("page_id", "snapshot_id")) -> DataFrame:
    """One row per record of each valid fetch, with its index ``pos`` and feed ``row_id``.

    ``row_id = start_index - 1 + pos``: feed positions count from 1, indexes from 0.
    """
    valid = classified.where(F.col("valid"))
    exploded = valid.select(*keep, "start_index", F.posexplode("_rows").alias("pos", "_rec"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        (F.col("start_index") - 1 + F.col("pos")).cast("long").alias("row_id"),
        *[F.col(f"_rec.{f}").alias(f) for f in RAW_FIELDS],
    )


def conform_raw_schema(df: DataFrame) -> DataFrame:
    """Lay the 11 raw string fields over records by name.

    Extra columns are dropped, missing ones become NULL strings and other
    types are cast to text, so records from any source line up.
    """
    cols = set(df.columns)
    keep = [c for c in ("row_id",) if c in cols]
    return df.select(
        *keep,
        *[(F.col(f).cast("string") if f in cols else F.lit(None).cast("string")).alias(f) for f in RAW_FIELDS],
    )
