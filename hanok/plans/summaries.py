"""Price summary jobs over the cleaned records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hanok.operators import cleaning, price_index, summaries
from hanok.plans.records import SEARCH_TERM, cleaned
from hanok.plans.sql import CLEAN_WITH, summary_select
from hanok.sinks.files import parquet_overwrite, read_clean_table, store_clean_table
from hanok.sinks.storage import run_dir


def price_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and formatted mean sale price per building use."""
    return summaries.price_by_usage(cleaned(spark, data_dir))


PRICE_BY_USAGE_SQL = f"{CLEAN_WITH} {summary_select('BLDG_USG')} FROM clean GROUP BY BLDG_USG"


def price_by_usage_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price summary per building use and filing year."""
    return summaries.price_by_usage_year(cleaned(spark, data_dir))


PRICE_BY_USAGE_YEAR_SQL = (
    f"{CLEAN_WITH} {summary_select('BLDG_USG, RCPT_YR', True)} FROM clean GROUP BY BLDG_USG, RCPT_YR"
)


def price_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price summary per district."""
    return summaries.price_by_district(cleaned(spark, data_dir))


PRICE_BY_DISTRICT_SQL = f"{CLEAN_WITH} {summary_select('CGG_NM', True)} FROM clean GROUP BY CGG_NM"


def price_quantiles_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile price per building use."""
    return summaries.price_quantiles_by_usage(cleaned(spark, data_dir))


def distinct_buildings_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals and distinct building names per district."""
    return summaries.distinct_buildings_by_district(cleaned(spark, data_dir))


DISTINCT_BUILDINGS_BY_DISTRICT_SQL = f"""{CLEAN_WITH}
SELECT CGG_NM, count(*) AS deals, count(DISTINCT BLDG_NM) AS buildings FROM clean GROUP BY CGG_NM"""


def building_search_summary(spark: SparkSession, data_dir: str, building: str = SEARCH_TERM) -> DataFrame:
    """Price summary per building use over the records a building-name search returns."""
    found = cleaning.search_transactions(cleaned(spark, data_dir), building=building)
    return summaries.price_summary(found, ("BLDG_USG",), with_deals=True)


BUILDING_SEARCH_SUMMARY_SQL = f"""{CLEAN_WITH} {summary_select('BLDG_USG', True)}
FROM clean WHERE contains(BLDG_NM, '{SEARCH_TERM}') GROUP BY BLDG_USG"""


def price_per_area_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, lowest and highest price per square metre of building area per district."""
    return summaries.price_per_area_by_district(cleaned(spark, data_dir))


PRICE_PER_AREA_BY_DISTRICT_SQL = f"""{CLEAN_WITH}
SELECT CGG_NM, count(*) AS deals, avg(THING_AMT / CAST(ARCH_AREA AS DOUBLE)) AS mean_price_per_m2,
       min(THING_AMT / CAST(ARCH_AREA AS DOUBLE)) AS min_price_per_m2,
       max(THING_AMT / CAST(ARCH_AREA AS DOUBLE)) AS max_price_per_m2
FROM clean WHERE THING_AMT IS NOT NULL AND ARCH_AREA IS NOT NULL AND ARCH_AREA > 0 GROUP BY CGG_NM"""


def late_filing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records filed a year or more after their contract day, per district and filing year."""
    return summaries.late_filing_report(cleaned(spark, data_dir))


LATE_FILING_REPORT_SQL = f"""{CLEAN_WITH}
SELECT CGG_NM, RCPT_YR, count(*) AS deals,
       count(*) FILTER (WHERE make_date(RCPT_YR, 1, 1) - CTRT_DAY >= 365) AS late,
       CAST(max(make_date(RCPT_YR, 1, 1) - CTRT_DAY) FILTER (WHERE make_date(RCPT_YR, 1, 1) > CTRT_DAY) AS INTEGER) AS max_days_late
FROM clean WHERE RCPT_YR IS NOT NULL AND CTRT_DAY IS NOT NULL GROUP BY CGG_NM, RCPT_YR"""


def price_trend_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean price per building use and its change from the previous filing year."""
    return summaries.price_trend_by_usage(cleaned(spark, data_dir))


PRICE_TREND_BY_USAGE_SQL = f"""{CLEAN_WITH},
yearly AS (SELECT BLDG_USG, RCPT_YR, count(*) AS deals, avg(THING_AMT) AS mean_price
           FROM clean WHERE RCPT_YR IS NOT NULL GROUP BY BLDG_USG, RCPT_YR),
l AS (SELECT *, lag(RCPT_YR) OVER w AS previous_year, lag(mean_price) OVER w AS previous_mean_price
      FROM yearly WINDOW w AS (PARTITION BY BLDG_USG ORDER BY RCPT_YR))
SELECT *, CASE WHEN previous_mean_price > 0
               THEN (mean_price - previous_mean_price) / previous_mean_price * 100.0 END AS change_pct
FROM l"""


def price_change_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each building's median price from one filing year to the next."""
    return summaries.price_change_by_building(cleaned(spark, data_dir))


PRICE_CHANGE_BY_BUILDING_SQL = f"""{CLEAN_WITH},
yearly AS (SELECT BLDG_NM, RCPT_YR, count(*) AS deals, median(THING_AMT) AS median_price
           FROM clean WHERE RCPT_YR IS NOT NULL AND THING_AMT IS NOT NULL GROUP BY BLDG_NM, RCPT_YR)
SELECT y.*, p.median_price AS previous_median,
       CASE WHEN p.median_price <> 0 THEN 100 * (y.median_price - p.median_price) / p.median_price END AS change_pct
FROM yearly y JOIN yearly p ON y.BLDG_NM = p.BLDG_NM AND y.RCPT_YR = p.RCPT_YR + 1"""


def repeat_sale_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price index per building use, from homes sold more than once."""
    return price_index.repeat_sale_index(price_index.repeat_sales(cleaned(spark, data_dir)))


def market_report_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the cleaned table under ``out``, then the market report made from it, replacing earlier ones."""
    out = out or run_dir(spark, "market_report")
    store_clean_table(cleaned(spark, data_dir), f"{out}/clean_transactions")
    return stored_market_report(spark, out)


def stored_market_report(spark: SparkSession, out: str) -> DataFrame:
    """Make the market report from the cleaned table already stored under ``out``."""
    report = summaries.market_report(read_clean_table(spark, f"{out}/clean_transactions"))
    parquet_overwrite(report, f"{out}/market_report")
    return spark.read.schema(report.schema).parquet(f"{out}/market_report")


MARKET_REPORT_REFRESH_SQL = f"""{CLEAN_WITH}
{summary_select("""coalesce(nullif(concat_ws('+', CASE WHEN grouping(CGG_NM) = 0 THEN 'CGG_NM' END,
       CASE WHEN grouping(BLDG_USG) = 0 THEN 'BLDG_USG' END,
       CASE WHEN grouping(RCPT_YR) = 0 THEN 'RCPT_YR' END), ''), 'all') AS level, CGG_NM, BLDG_USG, RCPT_YR""", True)}
FROM clean GROUP BY CUBE (CGG_NM, BLDG_USG, RCPT_YR)"""
