"""Data-quality reports over landed feed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hanok.functions import lenient_int
from hanok.operators.cleaning import DEDUP_KEYS, EXCLUDED_FLOOR, typed_columns
from hanok.schema import CHECKED_FIELDS, RAW_FIELDS


def _failure_checks() -> dict[str, Column]:
    """For each checked field: true when the raw value is present but does not type."""
    typed = typed_columns()
    typed["ARCH_YR"] = lenient_int("ARCH_YR")
    return {f: F.col(f).isNotNull() & typed[f].isNull() for f in CHECKED_FIELDS}


def raw_record_validation(records: DataFrame) -> DataFrame:
    """One row per ``row_id`` with the fields that fail typing, in feed order.

    Copies of a record landed twice are equal in every field, so grouping on
    all columns folds them into one row, flagged by ``landed_twice``; the
    count is a hash aggregation, partial on the map side.  The raw fields are
    kept so invalid records can be set aside.
    """
    per_id = records.groupBy("row_id", *RAW_FIELDS).agg(F.count(F.lit(1)).alias("_copies"))
    checks = _failure_checks()
    bad = F.filter(
        F.array(*[F.when(checks[f], F.lit(f)) for f in CHECKED_FIELDS]), lambda x: x.isNotNull()
    )
    return per_id.select(
        "row_id",
        (F.col("_copies") > 1).alias("landed_twice"),
        bad.alias("bad_fields"),
        (F.size(bad) == 0).alias("valid"),
        *RAW_FIELDS,
    )


def column_quality_profile(records: DataFrame) -> DataFrame:
    """Per raw field: rows, NULLs, blank values, values failing typing, distinct values.

    Every landed row counts, copies included.  Counts come from one pass of
    partial aggregation; the distinct count is an exact two-step aggregation
    over (field, value) pairs, so no single task ever holds a field's values.
    """
    checks = _failure_checks()
    unpivot = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f).alias("value"),
                    (checks[f] if f in checks else F.lit(False)).alias("bad"),
                )
                for f in RAW_FIELDS
            ]
        )
    )
    cells = records.select(unpivot.alias("c")).select("c.field", "c.value", "c.bad")
    by_value = cells.groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("bad").cast("long")).alias("_bad"),
    )
    blank = F.col("value").isNotNull() & (F.regexp_replace("value", r"\s", "") == "")
    profile = by_value.groupBy("field").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(blank, F.col("_n")).otherwise(0)).cast("long").alias("blanks"),
        F.sum("_bad").cast("long").alias("unparsable"),
        F.count("value").cast("long").alias("distinct_values"),
    )
    return profile


def duplicate_sale_report(typed: DataFrame, excluded_floor: int = EXCLUDED_FLOOR) -> DataFrame:
    """Keys (building, contract day) held by two or more records, and what the dedup does to them.

    ``typed`` holds one row per ``row_id``.  ``kept_dropped`` is true when the
    surviving record is later removed by the floor or name filter, so the key
    vanishes from the cleaned table; the survivor's floor comes from
    ``min_by(FLR, row_id)``, and its name is the key's.  All aggregates have
    fixed-width buffers, so they run as hash aggregations, partial on the map
    side, and a key holding many records stays cheap.
    """
    per_key = typed.groupBy(*DEDUP_KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("row_id").alias("kept_row_id"),
        F.min_by("FLR", "row_id").alias("_kept_floor"),
        F.count_distinct("THING_AMT").alias("distinct_prices"),
    )
    kept_floor = F.col("_kept_floor")
    dropped = kept_floor.isNull() | (kept_floor == F.lit(excluded_floor)) | F.col("BLDG_NM").isNull()
    return per_key.where(F.col("records") >= 2).select(
        "BLDG_NM",
        "CTRT_DAY",
        F.col("records").cast("long"),
        "kept_row_id",
        F.col("distinct_prices").cast("long"),
        dropped.alias("kept_dropped"),
    )
