"""Input that nearly has the right form; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from hanok.functions.columns import lenient_int, one_json_value, parse_contract_date
from hanok.operators.summaries import late_filing_report
from hanok.plans.feed import apply_snapshots
from hanok.schema import RAW_FIELDS
from hanok.sources.feed import classify_pages
from hanok.sources.predictions import json_records_scan


# Text that closes a bracket put before it, so that a parser stops before the junk.
CLOSING = ['{"a":1}] junk', '{"a":1},0] junk', '{"a":1}]', '{"a":1},0]', '{"a":1},0,0] junk']


def test_trailing_text_is_rejected(spark):
    good = ['{"a":1}', ' {"a":1}\n', '{"a":"]"}', '{"a":[1,{"b":"],0]"}]}']
    bad = ['{"a":1} junk', '{"a":1},{"a":2}', '{"a":', "", None, *CLOSING]
    texts = good + bad
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    found = [r[0] for r in rows.orderBy("i").select(one_json_value("t")).collect()]
    assert found == [True] * len(good) + [False] * len(bad)
    numbers = spark.createDataFrame([("12\n", "20240101\n"), ("12", "20240101")], "n string, d string")
    assert [tuple(r) for r in numbers.select(lenient_int("n"), parse_contract_date("d")).collect()] == [
        (None, None),
        (12, dt.date(2024, 1, 1)),
    ]


def test_prediction_records_may_hold_nan_but_nothing_after(spark):
    rows = spark.createDataFrame([('{"RCPT_YR":2020,"prediction":NaN}',), ('{"RCPT_YR":2020} junk',)], "record string")
    found = json_records_scan(rows).select("RCPT_YR", F.isnan("prediction").alias("nan")).collect()
    assert [(r.RCPT_YR, r.nan) for r in found] == [(2020, True), (None, False)]


def test_late_filing(spark):
    rows = [("a", 2020, dt.date(2018, 1, 1)), ("a", 2020, dt.date(2020, 5, 1)), ("b", 2020, dt.date(2020, 5, 1)), ("c", 20240110, dt.date(2020, 5, 1))]
    found = late_filing_report(spark.createDataFrame(rows, "CGG_NM string, RCPT_YR int, CTRT_DAY date"))
    assert sorted(map(tuple, found.collect())) == [("a", 2020, 2, 1, 730), ("b", 2020, 1, 0, None), ("c", 20240110, 1, 0, None)]


def test_later_pages_of_a_known_snapshot_are_taken_in(spark, tmp_path):
    def page(page_id, row_id):
        fields = {f: "x" for f in RAW_FIELDS}
        return {"row_id": row_id, "snapshot_id": 1, "page_id": page_id, "fetched_at": dt.datetime(2024, 1, page_id), **fields}

    first, second = (spark.createDataFrame([page(n, n * 10)]) for n in (1, 2))
    apply_snapshots(first, str(tmp_path))
    assert apply_snapshots(first.union(second), str(tmp_path)).count() == 2
