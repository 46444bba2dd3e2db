"""The whole schedule as one run: ingest, model, publication and dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hanok.functions import prediction_json
from hanok.operators import model
from hanok.plans.dashboard import refresh_dashboard
from hanok.plans.feed import FEED_CLEAN_WITH, feed_ingest
from hanok.plans.model import moments_sql, solve_sql, store_price_model
from hanok.plans.sql import int_rule
from hanok.schema import PREDICTION_FIELDS
from hanok.sinks.files import read_clean_table, read_if_exists
from hanok.sinks.storage import run_dir

# Feed positions whose rows one task numbers.
NUMBERED_TOGETHER = 1_000_000


def number_rows(rows: DataFrame) -> DataFrame:
    """Add ``seq``, each row's place in ``row_id`` order, from 0.

    Ranges of row ids are counted first, so that every range can be numbered by itself.
    """
    ranged = rows.withColumn("_range", F.floor(F.col("row_id") / NUMBERED_TOGETHER))
    before = F.sum("n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    counts = ranged.groupBy("_range").agg(F.count("*").alias("n")).select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("row_id")) - 1
    return ranged.join(counts, "_range").withColumn("seq", (F.col("_before") + place).cast("int")).drop("_range", "_before")


def publish_run(predictions: DataFrame, path: str) -> None:
    """Add numbered predictions to the published records at ``path`` as a new run, each one JSON object."""
    spark = predictions.sparkSession
    earlier = read_if_exists(spark, path)
    run, record = (None, None) if earlier is None else earlier.agg(F.max("run_id"), F.max("record_id")).first()
    rows = predictions.select(
        (F.lit((record or 0) + 1) + F.col("seq")).cast("long").alias("record_id"),
        F.lit((run or 0) + 1).cast("long").alias("run_id"),
        F.current_timestamp().alias("published_at"),
        "seq",
        prediction_json(predictions).alias("record"),
    )
    rows.write.mode("append").parquet(path)


def run_schedule(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Ingest the fetched feed, fit the price model on it, publish the predictions and refresh the dashboard.

    Everything is stored under ``out``: the tables of ``feed_ingest``, the
    ``price_model``, all published runs as ``prediction_records.parquet``, and
    the ``dashboard`` of the newest run.  The run is published only after all
    stages before it have succeeded, so the dashboard stays on the previous one
    if any fails, as it does when there are no training rows.

    Returns the new run's records; ``point`` numbers those on the chart.
    """
    feed_ingest(spark, data_dir, out)
    clean = read_clean_table(spark, f"{out}/clean_transactions")
    store_price_model(clean, f"{out}/price_model")
    coefs = model.coefficients(spark.read.parquet(f"{out}/price_model"))
    carried = ("RCPT_YR", "BLDG_NM", "CTRT_DAY", "THING_AMT", "BLDG_USG")
    scored = model.predict_prices(model.assemble_features(clean, carried), coefs)
    numbered = number_rows(model.select_prediction_columns(scored))
    publish_run(numbered, f"{out}/prediction_records.parquet")

    points = refresh_dashboard(spark, out, f"{out}/dashboard").select("seq", "point")
    return numbered.join(points, "seq", "left").select("row_id", "seq", *PREDICTION_FIELDS, "point")


def scheduled_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run, writing into a fresh folder under the session's shared folder."""
    return run_schedule(spark, data_dir, run_dir(spark, "scheduled_dashboard_run"))


# The newest feed records cleaned, the model fitted on them, and the first ten scored rows charted once per day.
SCHEDULED_DASHBOARD_RUN_SQL = f"""{FEED_CLEAN_WITH},
train AS (SELECT *, CAST(ARCH_AREA AS DOUBLE) AS x0, CAST(FLR AS DOUBLE) AS x1, CAST({int_rule('ARCH_YR')} AS DOUBLE) AS x2,
                 CAST(THING_AMT AS DOUBLE) AS y FROM fclean),
train_ok AS (SELECT * FROM train WHERE x0 IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL AND y IS NOT NULL),
stats AS ({moments_sql('train_ok')}),
solved AS ({solve_sql('stats', '0.01')}),
p AS (SELECT *, CAST(row_number() OVER (ORDER BY row_id) - 1 AS INTEGER) AS seq,
             (my - (w0 * m0 + w1 * m1 + w2 * m2)) + w0 * x0 + w1 * x1 + w2 * x2 AS prediction FROM train_ok, solved),
head AS (SELECT * FROM p WHERE seq < 10 QUALIFY row_number() OVER (PARTITION BY CTRT_DAY ORDER BY seq) = 1),
points AS (SELECT seq, CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS point FROM head)
SELECT row_id, seq, RCPT_YR, BLDG_NM, CTRT_DAY, THING_AMT, prediction, BLDG_USG, point FROM p LEFT JOIN points USING (seq)"""
