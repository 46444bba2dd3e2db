"""Stored outputs replace what they should, keep what they should, and survive replays."""

import tempfile

from pyspark.sql import functions as F

from hanok.operators import cleaning
from hanok.plans import feed
from hanok.sinks.files import parquet_overwrite, read_clean_table, store_clean_table
from hanok.sources.tables import deal_records


def test_overwrite_replaces_earlier_output(spark, tmp_path):
    path = str(tmp_path / "t")
    parquet_overwrite(spark.range(10), path)
    parquet_overwrite(spark.range(3), path)
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [0, 1, 2]


def test_year_overwrite_keeps_other_years(spark, sf_dir, tmp_path):
    path = str(tmp_path / "clean")
    clean = cleaning.clean_transactions(deal_records(spark, sf_dir))
    store_clean_table(clean, path)
    before = read_clean_table(spark, path)
    years = [r[0] for r in before.select("RCPT_YR").distinct().collect()]
    one = sorted(y for y in years if y is not None)[0]
    patch = clean.where(F.col("RCPT_YR") == one).limit(3)
    store_clean_table(patch, path, only_present_years=True)
    store_clean_table(patch, path, only_present_years=True)
    after = read_clean_table(spark, path)
    assert after.where(F.col("RCPT_YR") == one).count() == 3
    assert after.where(~F.col("RCPT_YR").eqNullSafe(F.lit(one))).count() == before.where(
        ~F.col("RCPT_YR").eqNullSafe(F.lit(one))
    ).count()


def test_reapplying_snapshots_changes_nothing(spark, odd_dir):
    state = tempfile.mkdtemp(prefix="hanok-state-")
    rows = feed.fetched_rows(spark, odd_dir)
    first = sorted(map(tuple, feed.apply_snapshots(rows, state).collect()))
    again = sorted(map(tuple, feed.apply_snapshots(rows, state).collect()))
    assert first == again
    logged = spark.read.parquet(f"{state}/_applied").select("snapshot_id").distinct().count()
    assert logged == rows.select("snapshot_id").distinct().count()


def test_year_overwrite_job_is_repeatable(spark, sf_dir):
    a = sorted(map(tuple, feed.clean_table_year_overwrite(spark, sf_dir).collect()))
    b = sorted(map(tuple, feed.clean_table_year_overwrite(spark, sf_dir).collect()))
    assert a == b
