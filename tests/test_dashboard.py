import json
import math

import pytest

from hanok.plans import dashboard
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (dashboard.json_records_scan, dashboard.JSON_RECORDS_SCAN_SQL),
    (dashboard.prediction_table, dashboard.PREDICTION_TABLE_SQL),
    (dashboard.chart_series, dashboard.CHART_SERIES_SQL),
    (dashboard.chart_series_all_dates, dashboard.CHART_SERIES_ALL_DATES_SQL),
    (dashboard.price_axis_range, dashboard.PRICE_AXIS_RANGE_SQL),
    (dashboard.page_count, dashboard.PAGE_COUNT_SQL),
    (dashboard.prediction_residual_by_usage, dashboard.PREDICTION_RESIDUAL_BY_USAGE_SQL),
    (dashboard.dashboard_refresh, dashboard.DASHBOARD_REFRESH_SQL),
    (dashboard.lookup_request_answer, dashboard.LOOKUP_REQUEST_ANSWER_SQL),
    (dashboard.variant_table_load, dashboard.VARIANT_TABLE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck_for(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12)
    return a == b


def test_json_export_round_trips(spark, odd_dir):
    scan = {r["record_id"]: r for r in dashboard.json_records_scan(spark, odd_dir).collect()}
    lines = dashboard.json_export(spark, odd_dir).collect()
    assert len(lines) == len(scan)
    for row in lines:
        obj = json.loads(row["line"])
        want = scan[row["record_id"]]
        assert list(obj) == ["RCPT_YR", "BLDG_NM", "CTRT_DAY", "THING_AMT", "prediction", "BLDG_USG"]
        for k, v in obj.items():
            w = want[k]
            if k == "prediction" and w is not None and math.isnan(w):
                w = None
            assert _same(v, w), (k, v, w)


def test_variant_table_holds_the_standard_json_records(spark, odd_dir):
    back = dashboard.variant_table_load(spark, odd_dir)
    got = sorted(map(tuple, back.collect()), key=repr)
    want = [
        tuple(r)
        for r in dashboard.json_records_scan(spark, odd_dir)
        .where("prediction IS NULL OR NOT isnan(prediction)")
        .select("RCPT_YR", "BLDG_NM", "CTRT_DAY", "THING_AMT", "prediction", "BLDG_USG")
        .collect()
    ]
    assert got == sorted(want, key=repr)
    again = dashboard.variant_table_load(spark, odd_dir)
    assert again.count() == len(got)
