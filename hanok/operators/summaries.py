"""Price summaries over cleaned records.

All of them are hash aggregations: partial aggregates are built on the map
side, so a hot group (one building use can hold most sales) costs one row
per map task in the shuffle, never the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hanok.functions import format_price


def price_summary(df: DataFrame, by: Sequence[str], with_deals: bool = False) -> DataFrame:
    """Lowest, highest and formatted mean ``THING_AMT`` per group.

    Groups compare text exactly and NULL is a group of its own.  A group whose
    prices are all NULL still appears, with NULL summaries.
    """
    return df.groupBy(*by).agg(*_summary_columns()[0 if with_deals else 1 :])


def _summary_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("deals"),
        F.min("THING_AMT").alias("min_price"),
        F.max("THING_AMT").alias("max_price"),
        format_price(F.avg("THING_AMT")).alias("avg_price"),
    ]


def market_report(clean: DataFrame, columns: Sequence[str] = ("CGG_NM", "BLDG_USG", "RCPT_YR")) -> DataFrame:
    """Price summary for every combination of ``columns``, subtotals and grand total included.

    ``level`` names the columns a row is grouped by, joined by ``+``; the
    others are NULL.  The grand total is the level ``all``, which has one row
    even for an empty table.  All other levels come from one aggregation.
    """
    sets = [list(s) for n in range(1, len(columns) + 1) for s in combinations(columns, n)]
    level = F.concat_ws("+", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in columns))
    grouped = clean.groupingSets([[F.col(c) for c in s] for s in sets], *columns)
    parts = grouped.agg(level.alias("level"), *_summary_columns())
    total = clean.agg(*_summary_columns()).withColumn("level", F.lit("all"))
    summary = ["deals", "min_price", "max_price", "avg_price"]
    return parts.unionByName(total, allowMissingColumns=True).select("level", *columns, *summary)


def price_change_by_building(clean: DataFrame) -> DataFrame:
    """Median price per building and filing year, with its change from the year directly before.

    Years whose preceding year has no priced sale of the building are left
    out.  The exact median keeps one count per distinct price of a group, and
    the window that pairs the years spans one row per (building, year).
    """
    priced = clean.where(F.col("RCPT_YR").isNotNull() & F.col("THING_AMT").isNotNull())
    yearly = priced.groupBy("BLDG_NM", "RCPT_YR").agg(
        F.count(F.lit(1)).alias("deals"), F.median("THING_AMT").alias("median_price")
    )
    w = Window.partitionBy("BLDG_NM").orderBy("RCPT_YR")
    paired = yearly.withColumns(
        {"previous_year": F.lag("RCPT_YR").over(w), "previous_median": F.lag("median_price").over(w)}
    ).where(F.col("previous_year").cast("long") + 1 == F.col("RCPT_YR"))
    change = 100 * (F.col("median_price") - F.col("previous_median")) / F.col("previous_median")
    return paired.select(
        "BLDG_NM",
        "RCPT_YR",
        "deals",
        "median_price",
        "previous_median",
        F.when(F.col("previous_median") != 0, change).alias("change_pct"),
    )


def price_by_usage(clean: DataFrame, by: Sequence[str] = ("BLDG_USG",)) -> DataFrame:
    """The flagship summary: min, max and formatted mean price per building use."""
    return price_summary(clean, by)


def price_by_usage_year(clean: DataFrame) -> DataFrame:
    """Price summary per building use and filing year, with the number of deals."""
    return price_summary(clean, ("BLDG_USG", "RCPT_YR"), with_deals=True)


def price_by_district(clean: DataFrame) -> DataFrame:
    """Price summary per district, with the number of deals."""
    return price_summary(clean, ("CGG_NM",), with_deals=True)


def price_quantiles_by_usage(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the price per building use.

    ``percentile_approx`` keeps a bounded sketch per group, so its memory does
    not grow with the group; the rank error is at most ``n / accuracy``.
    """
    priced = clean.where(F.col("THING_AMT").isNotNull())
    q = F.percentile_approx("THING_AMT", [0.5, 0.9], accuracy)
    return (
        priced.groupBy("BLDG_USG")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "BLDG_USG",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


def distinct_buildings_by_district(clean: DataFrame) -> DataFrame:
    """Deals and distinct building names per district.

    Counted in two aggregation steps: first (district, name) pairs, then pairs
    per district.  Both steps aggregate partially before their shuffle, the
    shuffled data is bounded by the number of distinct names, and the count
    is exact, which a HyperLogLog sketch cannot promise for small districts.
    """
    pairs = clean.groupBy("CGG_NM", "BLDG_NM").agg(F.count(F.lit(1)).alias("_deals"))
    return pairs.groupBy("CGG_NM").agg(
        F.sum("_deals").cast("long").alias("deals"),
        F.count("BLDG_NM").cast("long").alias("buildings"),
    )


def price_per_area_by_district(clean: DataFrame) -> DataFrame:
    """Mean price per square metre of building area per district.

    Only records with a price and a positive building area count.  The mean
    of per-record ratios is a hash aggregation, partial on the map side.
    """
    ok = F.col("THING_AMT").isNotNull() & F.col("ARCH_AREA").isNotNull() & (F.col("ARCH_AREA") > 0)
    ratio = F.col("THING_AMT") / F.col("ARCH_AREA").cast("double")
    return clean.where(ok).groupBy("CGG_NM").agg(
        F.count(F.lit(1)).alias("deals"),
        F.avg(ratio).alias("mean_price_per_m2"),
        F.min(ratio).alias("min_price_per_m2"),
        F.max(ratio).alias("max_price_per_m2"),
    )


def late_filing_report(clean: DataFrame, min_days: int = 365) -> DataFrame:
    """Per district and filing year: records filed ``min_days`` or more after the contract day.

    The filing date is taken as 1 January of the filing year, the earliest
    day it can be, so a counted record was filed at least that late.  Years
    outside 1 to 9999 count as filed on time, and a group without any delay
    has no longest one.
    """
    year = F.when(F.col("RCPT_YR").between(1, 9999), F.col("RCPT_YR"))
    filed = F.make_date(year, F.lit(1), F.lit(1))
    lag = F.datediff(filed, F.col("CTRT_DAY"))
    dated = clean.where(F.col("RCPT_YR").isNotNull() & F.col("CTRT_DAY").isNotNull())
    return dated.groupBy("CGG_NM", "RCPT_YR").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(F.when(lag >= min_days, 1).otherwise(0)).cast("long").alias("late"),
        F.max(F.when(lag > 0, lag)).alias("max_days_late"),
    )


def price_trend_by_usage(clean: DataFrame) -> DataFrame:
    """Mean price per building use and filing year, with the change from the use's previous year.

    The yearly means come from a hash aggregation; the window that pairs each
    year with the previous one spans one row per (use, year), so its size
    follows the number of years, not of records.
    """
    yearly = clean.where(F.col("RCPT_YR").isNotNull()).groupBy("BLDG_USG", "RCPT_YR").agg(
        F.count(F.lit(1)).alias("deals"), F.avg("THING_AMT").alias("mean_price")
    )
    w = Window.partitionBy("BLDG_USG").orderBy("RCPT_YR")
    prev_year, prev_mean = F.lag("RCPT_YR").over(w), F.lag("mean_price").over(w)
    return yearly.select(
        "BLDG_USG",
        "RCPT_YR",
        "deals",
        "mean_price",
        prev_year.alias("previous_year"),
        prev_mean.alias("previous_mean_price"),
        F.when(prev_mean > 0, (F.col("mean_price") - prev_mean) / prev_mean * F.lit(100.0)).alias("change_pct"),
    )
