"""Dashboard reports over published prediction runs.

Per-run "first n records" steps use ``row_number() <= n``, which Spark
turns into a partial group limit before the shuffle, so a run holding most
records still sends at most ``n`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hanok.functions import price_band, round_prediction

TABLE_ROWS = 10
AXIS_PAD = 1000
PER_PAGE = 10


def first_per_run(scan: DataFrame, n: int = TABLE_ROWS) -> DataFrame:
    """The ``n`` records with the lowest ``seq`` of each run."""
    w = Window.partitionBy("run_id").orderBy(F.col("seq").asc())
    return scan.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def prediction_table(scan: DataFrame, n: int = TABLE_ROWS) -> DataFrame:
    """The dashboard table: first ``n`` records per run, prediction rounded to a whole number."""
    return first_per_run(scan, n).select(
        "run_id", "seq", "RCPT_YR", "BLDG_NM", "CTRT_DAY", "THING_AMT",
        round_prediction("prediction").alias("prediction"), "BLDG_USG",
    )


def _points(kept: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    predicted = round_prediction("prediction")
    low, high = price_band(predicted, F.col("THING_AMT"))
    w = Window.partitionBy("run_id").orderBy(F.col("seq").asc())
    return kept.select(
        "run_id",
        F.row_number().over(w).alias("point"),
        "seq",
        *extra,
        F.col("BLDG_NM").alias("label"),
        predicted.alias("predicted"),
        F.col("THING_AMT").alias("actual"),
        low.alias("low"),
        high.alias("high"),
        *[c for c in kept.columns if c == "records"],
    )


def chart_series(scan: DataFrame, n: int | None = TABLE_ROWS) -> DataFrame:
    """Predicted-versus-actual points: first ``n`` records of a run, then one per contract day.

    The limit comes first, so a run can give fewer than ``n`` points.
    """
    if n is None:
        return chart_series_all_dates(scan)
    head = first_per_run(scan, n)
    w = Window.partitionBy("run_id", "CTRT_DAY").orderBy(F.col("seq").asc())
    kept = head.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return _points(kept)


def chart_series_all_dates(scan: DataFrame) -> DataFrame:
    """One point per (run, contract day) over whole runs, with the day's record count.

    The first record per day is a ``min`` over a struct led by ``seq``, a
    partial aggregation; only the per-day survivors are numbered within a
    run, so the window holds one row per distinct day of the run.
    """
    first = F.min(F.struct("seq", "BLDG_NM", "THING_AMT", "prediction"))
    per_day = scan.groupBy("run_id", "CTRT_DAY").agg(first.alias("_f"), F.count(F.lit(1)).alias("records"))
    kept = per_day.select(
        "run_id", "CTRT_DAY", "_f.seq", "_f.BLDG_NM", "_f.THING_AMT", "_f.prediction", "records"
    )
    return _points(kept, ("CTRT_DAY",))


def price_axis_range(points: DataFrame, pad: int = AXIS_PAD) -> DataFrame:
    """The chart's price axis per run: lowest band value minus ``pad``, highest plus ``pad``."""
    return points.groupBy("run_id").agg(
        (F.min("low") - F.lit(pad)).cast("long").alias("axis_min"),
        (F.max("high") + F.lit(pad)).cast("long").alias("axis_max"),
    )


def prediction_residual_by_usage(scan: DataFrame) -> DataFrame:
    """Error of each published run against actual prices, per building use."""
    ok = F.col("THING_AMT").isNotNull() & F.col("prediction").isNotNull() & ~F.isnan("prediction")
    err = F.col("prediction") - F.col("THING_AMT")
    close = F.abs(err) <= F.lit(0.1) * F.col("THING_AMT")
    return scan.where(ok).groupBy("run_id", "BLDG_USG").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mean_error"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.sum(close.cast("long")).alias("within_10pct"),
    )


def current_run_id(scan: DataFrame):
    """The newest run: greatest ``published_at``, ties to the greatest ``run_id`` (a scalar)."""
    row = scan.agg(F.max_by("run_id", F.struct("published_at", "run_id")).alias("r")).first()
    return None if row is None else row["r"]
