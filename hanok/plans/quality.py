"""Data-quality jobs over the landed feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hanok.operators import cleaning, names, quality
from hanok.plans.sql import TYPED_CTE, day_rule, float_rule, int_rule
from hanok.schema import RAW_FIELDS
from hanok.sinks.files import parquet_overwrite
from hanok.sinks.storage import run_dir
from hanok.sources.tables import deal_records, distinct_records, spread_records


def raw_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed record against the typing rules and set invalid ones aside.

    Invalid records, with their raw fields and failing field names, are
    written to a quarantine table; the returned rows read the full check back.
    """
    out = run_dir(spark, "raw_record_validation")
    checked = quality.raw_record_validation(spread_records(deal_records(spark, data_dir)))
    parquet_overwrite(checked, f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    parquet_overwrite(stored.where(~F.col("valid")), f"{out}/quarantine")
    return stored.select("row_id", "landed_twice", "bad_fields", "valid")


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank, untypable and distinct values of each raw field."""
    return quality.column_quality_profile(deal_records(spark, data_dir))


def duplicate_sale_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building-and-day keys the dedup collapses, and whether the whole key vanishes."""
    typed = cleaning.cast_numeric_columns(distinct_records(deal_records(spark, data_dir)))
    return quality.duplicate_sale_report(typed)


def building_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building names that the feed spells in several ways, and the days on which that splits sales."""
    return names.building_name_variants(deal_records(spark, data_dir))


BUILDING_NAME_VARIANTS_SQL = f"""WITH {TYPED_CTE},
named AS (SELECT trim(nfc_normalize(BLDG_NM), ' ') AS name, BLDG_NM, CTRT_DAY FROM typed WHERE BLDG_NM IS NOT NULL),
days AS (SELECT name, CTRT_DAY FROM named WHERE CTRT_DAY IS NOT NULL
         GROUP BY ALL HAVING count(DISTINCT BLDG_NM) > 1)
SELECT name, count(DISTINCT BLDG_NM) AS spellings, count(*) AS records,
       (SELECT count(*) FROM days WHERE days.name = named.name) AS split_days
FROM named WHERE name <> '' GROUP BY name HAVING count(DISTINCT BLDG_NM) > 1"""


_CHECKS = {
    "RCPT_YR": int_rule("RCPT_YR"),
    "CTRT_DAY": day_rule("CTRT_DAY"),
    "THING_AMT": int_rule("THING_AMT"),
    "ARCH_AREA": float_rule("ARCH_AREA"),
    "LAND_AREA": float_rule("LAND_AREA"),
    "FLR": int_rule("FLR"),
    "ARCH_YR": int_rule("ARCH_YR"),
}


def _bad(f: str) -> str:
    return f"({f} IS NOT NULL AND ({_CHECKS[f]}) IS NULL)" if f in _CHECKS else "false"


RAW_RECORD_VALIDATION_SQL = f"""
WITH d AS (SELECT row_id, count(*) AS copies, {', '.join(f'any_value({f}) AS {f}' for f in RAW_FIELDS)}
           FROM deal_records GROUP BY row_id),
b AS (SELECT row_id, copies > 1 AS landed_twice,
        list_filter([{', '.join(f"CASE WHEN {_bad(f)} THEN '{f}' END" for f in _CHECKS)}], lambda x: x IS NOT NULL) AS bad_fields
      FROM d)
SELECT row_id, landed_twice, bad_fields, len(bad_fields) = 0 AS valid FROM b"""

COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, count(*) AS rows, count(*) - count({f}) AS nulls,
  count(*) FILTER (WHERE {f} IS NOT NULL AND regexp_replace({f}, '\\s', '', 'g') = '') AS blanks,
  count(*) FILTER (WHERE {_bad(f)}) AS unparsable, count(DISTINCT {f}) AS distinct_values
FROM deal_records"""
    for f in RAW_FIELDS
)

DUPLICATE_SALE_REPORT_SQL = f"""WITH {TYPED_CTE}
SELECT BLDG_NM, CTRT_DAY, count(*) AS records, min(row_id) AS kept_row_id,
       count(DISTINCT THING_AMT) AS distinct_prices,
       (arg_min_null(FLR, row_id) IS NULL OR arg_min_null(FLR, row_id) = -1 OR BLDG_NM IS NULL) AS kept_dropped
FROM typed GROUP BY BLDG_NM, CTRT_DAY HAVING count(*) >= 2"""
