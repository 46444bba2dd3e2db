"""The scheduled run and the topic relay; all pages and messages are made up for the tests."""

import json

import pytest

from hanok.plans.schedule import number_rows, run_schedule
from hanok.schema import SERVICE

PAGE = "page_id long, snapshot_id long, fetched_at timestamp, start_index long, end_index long, http_status int, body string"


def land(spark, folder, floor, n=30):
    sales = [
        dict(RCPT_YR="2024", BLDG_NM=f"B{i}", CTRT_DAY=f"202401{i % 3 + 1:02d}", THING_AMT=str(100 + 7 * i), ARCH_AREA=str(40 + i * i % 11), FLR=floor, ARCH_YR=str(2000 + i % 7), BLDG_USG="APT")
        for i in range(n)
    ]
    body = json.dumps({SERVICE: {"row": sales}})
    page = spark.createDataFrame([(1, 1, None, 1, n, 200, body), (2, 1, None, n + 1, 2 * n, 503, None)], PAGE)
    page.write.mode("overwrite").parquet(f"{folder}/feed_pages.parquet")


def test_schedule_publishes_one_run_after_another(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    land(spark, data, "3")
    first = sorted(map(tuple, run_schedule(spark, data, out).collect()))
    assert [r[1] for r in first] == list(range(30)) and len([r for r in first if r[-1]]) == 3
    assert sorted(map(tuple, run_schedule(spark, data, out).collect())) == first
    runs = spark.read.parquet(f"{out}/prediction_records.parquet")
    assert sorted(map(tuple, runs.groupBy("run_id").count().collect())) == [(1, 30), (2, 30)]
    assert runs.select("record_id").distinct().count() == 60
    chart = sorted(map(tuple, spark.read.parquet(f"{out}/dashboard/chart").collect()))
    assert {r[0] for r in chart} == {2}


def test_a_run_without_training_rows_changes_no_dashboard(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    land(spark, data, "3")
    run_schedule(spark, data, out)
    land(spark, data, "-1")
    (tmp_path / "out" / "state").rename(tmp_path / "old_state")  # the new pages stand alone
    chart = spark.read.parquet(f"{out}/dashboard/chart").collect()
    with pytest.raises(Exception, match="no training rows"):
        run_schedule(spark, data, out)
    assert spark.read.parquet(f"{out}/dashboard/chart").collect() == chart
    assert spark.read.parquet(f"{out}/prediction_records.parquet").count() == 30


def test_rows_are_numbered_across_ranges(spark):
    ids = [5, 999_999, 1_000_000, 3_000_001, 3_000_000, -7]
    found = number_rows(spark.createDataFrame([(i,) for i in ids], "row_id long")).collect()
    assert {r["row_id"]: r["seq"] for r in found} == {i: n for n, i in enumerate(sorted(ids))}
