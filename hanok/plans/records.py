"""Jobs over the landed feed records: typing, cleaning, filters, lookups and pages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hanok.functions import parse_contract_date as _parse_day
from hanok.operators import cleaning, reports
from hanok.plans.sql import CLEAN_WITH, DEDUP_CTE, TYPED_CTE
from hanok.sinks.files import read_clean_table, store_clean_table
from hanok.sinks.storage import run_dir
from hanok.sources.tables import deal_records, distinct_records, spread_records

# Defaults of the dashboard lookups.
SEARCH_TERM = "리버뷰"
LOOKUP_YEAR = 2024
PAGE = 3
PER_PAGE = 10
FIRST_ROWS = 10


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records of the landed feed (not stored)."""
    return cleaning.clean_transactions(spread_records(deal_records(spark, data_dir)))


def cast_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record typed by the lenient rules, one row per ``row_id``."""
    return cleaning.cast_numeric_columns(distinct_records(deal_records(spark, data_dir)))


CAST_NUMERIC_COLUMNS_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed"


def parse_contract_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw contract day of every record and the date it names, if any."""
    records = distinct_records(deal_records(spark, data_dir).select("row_id", "CTRT_DAY"))
    return records.select(
        "row_id", F.col("CTRT_DAY").alias("raw_day"), _parse_day("CTRT_DAY").alias("contract_day")
    )


PARSE_CONTRACT_DATE_SQL = """
SELECT DISTINCT row_id, CTRT_DAY AS raw_day,
  CASE WHEN regexp_full_match(CTRT_DAY, '[0-9]{8}')
       THEN CAST(TRY_STRPTIME(CTRT_DAY, '%Y%m%d') AS DATE) END AS contract_day
FROM deal_records"""


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per (building, contract day): the earliest in feed order."""
    typed = cleaning.cast_numeric_columns(spread_records(deal_records(spark, data_dir)))
    return cleaning.dedup_transactions(typed)


DEDUP_TRANSACTIONS_SQL = f"WITH {TYPED_CTE},\n{DEDUP_CTE} SELECT * FROM dedup"


def clean_transactions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the landed records and store them partitioned by filing year.

    The stored table replaces the one that an earlier run left under ``out``
    (by default a fresh folder); the returned DataFrame reads it back.
    """
    path = f"{out or run_dir(spark, 'clean_transactions')}/clean_transactions"
    store_clean_table(cleaned(spark, data_dir), path)
    return read_clean_table(spark, path)


CLEAN_TRANSACTIONS_SQL = f"{CLEAN_WITH} SELECT * FROM clean"


def filter_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records not on the excluded floor -1 and with a known floor."""
    typed = cleaning.cast_numeric_columns(distinct_records(deal_records(spark, data_dir)))
    return cleaning.filter_floor(typed).select("row_id", "FLR")


FILTER_FLOOR_SQL = f"WITH {TYPED_CTE} SELECT row_id, FLR FROM typed WHERE FLR <> -1"


def filter_named_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a building name; empty and blank names are kept."""
    records = distinct_records(deal_records(spark, data_dir).select("row_id", "BLDG_NM"))
    return cleaning.filter_named_buildings(records).select("row_id", "BLDG_NM")


FILTER_NAMED_BUILDINGS_SQL = "SELECT DISTINCT row_id, BLDG_NM FROM deal_records WHERE BLDG_NM IS NOT NULL"


def filter_build_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records whose year built reads as an integer."""
    return cleaning.filter_build_year(cleaned(spark, data_dir)).select("row_id", "ARCH_YR")


FILTER_BUILD_YEAR_SQL = f"""{CLEAN_WITH}
SELECT row_id, y AS ARCH_YR FROM (
  SELECT row_id, TRY_CAST(NULLIF(regexp_extract(trim(ARCH_YR), '^([+-]?[0-9]+)([.][0-9]+)?$', 1), '') AS INTEGER) AS y
  FROM clean) WHERE y IS NOT NULL"""


def filter_year(spark: SparkSession, data_dir: str, year: int = LOOKUP_YEAR) -> DataFrame:
    """Cleaned records filed in one year (the dashboard's year selection)."""
    return cleaning.filter_year(cleaned(spark, data_dir), year).select(
        "row_id", "RCPT_YR", "BLDG_NM", "CTRT_DAY", "THING_AMT"
    )


FILTER_YEAR_SQL = f"""{CLEAN_WITH}
SELECT row_id, RCPT_YR, BLDG_NM, CTRT_DAY, THING_AMT FROM clean WHERE RCPT_YR = {LOOKUP_YEAR}"""


def search_transactions(
    spark: SparkSession,
    data_dir: str,
    building: str | None = SEARCH_TERM,
    day: _dt.date | str | None = None,
) -> DataFrame:
    """Cleaned records matching the dashboard's search box (building term and/or day)."""
    found = cleaning.search_transactions(cleaned(spark, data_dir), building, day)
    return found.select("row_id", "BLDG_NM", "CTRT_DAY", "THING_AMT")


SEARCH_TRANSACTIONS_SQL = f"""{CLEAN_WITH}
SELECT row_id, BLDG_NM, CTRT_DAY, THING_AMT FROM clean WHERE contains(BLDG_NM, '{SEARCH_TERM}')"""


def first_rows(spark: SparkSession, data_dir: str, n: int = FIRST_ROWS) -> DataFrame:
    """The first ``n`` cleaned records in feed order."""
    return reports.first_rows(cleaned(spark, data_dir), n)


FIRST_ROWS_SQL = f"""{CLEAN_WITH}
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, *
FROM clean ORDER BY row_id LIMIT {FIRST_ROWS}"""


def page_rows(spark: SparkSession, data_dir: str, page: int = PAGE, per_page: int = PER_PAGE) -> DataFrame:
    """One page of cleaned records in feed order."""
    clean = cleaned(spark, data_dir).select("row_id", "BLDG_NM", "CTRT_DAY", "THING_AMT")
    return reports.page_rows(clean, page, per_page)


PAGE_ROWS_SQL = f"""{CLEAN_WITH}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY row_id) AS position, row_id, BLDG_NM, CTRT_DAY, THING_AMT FROM clean)
WHERE position > {(PAGE - 1) * PER_PAGE} AND position <= {PAGE * PER_PAGE}"""


def first_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first cleaned record of each contract day, with the day's record count."""
    return reports.first_per_date(cleaned(spark, data_dir))


FIRST_PER_DATE_SQL = f"""{CLEAN_WITH}
SELECT CTRT_DAY, min(row_id) AS row_id, arg_min_null(BLDG_NM, row_id) AS BLDG_NM,
       arg_min_null(THING_AMT, row_id) AS THING_AMT, count(*) AS records
FROM clean GROUP BY CTRT_DAY"""
