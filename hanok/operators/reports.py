"""Dashboard reports over cleaned records: first rows, pages and first record per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, n: int = 10, order_by: str = "row_id") -> DataFrame:
    """The ``n`` rows with the lowest ``order_by``, numbered 1..n as ``position``.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its own best ``n`` rows and no global sort is run.
    """
    top = df.orderBy(F.col(order_by).asc()).limit(n)
    w = Window.orderBy(F.col(order_by).asc())
    return top.select(F.row_number().over(w).alias("position"), *df.columns)


def page_rows(df: DataFrame, page: int = 1, per_page: int = 10, order_by: str = "row_id") -> DataFrame:
    """One page of rows in ``order_by`` order, pages counted from 1.

    A page past the end is empty.  ``position`` counts from 1 over the whole
    ordering.  Each task keeps ``page * per_page`` rows, so a deep page costs
    more than the first one.
    """
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page must be at least 1")
    skip = (page - 1) * per_page
    rows = df.orderBy(F.col(order_by).asc()).offset(skip).limit(per_page)
    w = Window.orderBy(F.col(order_by).asc())
    return rows.select((F.row_number().over(w) + F.lit(skip)).cast("long").alias("position"), *df.columns)


def page_count(records: DataFrame, by: str | None = None, per_page: int = 10) -> DataFrame:
    """Number of pages the records fill at ``per_page`` rows per page (per ``by`` group)."""
    if per_page < 1:
        raise ValueError("per_page must be at least 1")
    grouped = records.groupBy(by) if by else records.groupBy()
    counted = grouped.agg(F.count(F.lit(1)).alias("records"))
    pages = F.ceil(F.col("records") / F.lit(per_page)).cast("long")
    return counted.withColumn("pages", pages)


def first_per_date(df: DataFrame, order_by: str = "row_id") -> DataFrame:
    """The first row (lowest ``order_by``) for each contract day, with the day's record count.

    A ``min`` over a struct led by the order key finds the first row: it is an
    aggregation, partial on the map side, so one busy day never lands whole
    in one task.
    """
    first = F.min(F.struct(order_by, "BLDG_NM", "THING_AMT"))
    return df.groupBy("CTRT_DAY").agg(first.alias("_f"), F.count(F.lit(1)).alias("records")).select(
        "CTRT_DAY",
        F.col(f"_f.{order_by}").alias(order_by),
        F.col("_f.BLDG_NM").alias("BLDG_NM"),
        F.col("_f.THING_AMT").alias("THING_AMT"),
        "records",
    )
