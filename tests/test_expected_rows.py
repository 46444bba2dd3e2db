"""Reports compared with rows written out by hand; all input is made up for the tests."""

import datetime as dt
import json
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hanok.operators import comparables
from hanok.operators.cleaning import clean_transactions
from hanok.operators.dashboard import chart_series, price_axis_range
from hanok.operators.lookup import answer_requests
from hanok.operators.summaries import market_report, price_change_by_building
from hanok.plans.feed import xml_year_ingest
from hanok.schema import RAW_FIELDS, SERVICE


def moment(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_answers_to_requests(spark):
    scan = spark.createDataFrame(
        [
            (1, moment(2), 2023, "Han River"), (1, moment(2), 2023, "Riverside"), (1, moment(2), 2024, None),
            (2, moment(4), 2023, "Han River"), (2, moment(4), None, "River River"),
        ],
        "run_id long, published_at timestamp, RCPT_YR int, BLDG_NM string",
    )
    asked = [
        (1, moment(1), {"query": None, "year": "2023"}),  # before the first run
        (2, moment(2), {"query": None, "year": "2023"}),
        (3, moment(3), {"query": " River ", "year": "2023"}),
        (4, moment(4), {"query": "River", "year": "1999"}),
        (5, moment(9), {"query": "river", "year": "2023"}),
        (6, moment(9), {"query": "  ", "year": "2023"}),
        (7, moment(9), {"query": "River"}),
        (8, moment(9), {"query": None, "year": 2023}),
    ]
    rows = [(i, at, json.dumps(message)) for i, at, message in asked] + [(9, moment(9), "ping")]
    found = answer_requests(spark.createDataFrame(rows, "request_id long, received_at timestamp, message string"), scan)
    assert sorted(map(tuple, found.collect())) == [
        (1, "year", None, 0), (2, "year", 1, 2), (3, "search", 1, 2), (4, "search", 2, 2), (5, "search", 2, 0),
        (6, "rejected", None, None), (7, "rejected", None, None), (8, "year", 2, 1), (9, "rejected", None, None),
    ]


def test_xml_years_are_cleaned_apart_and_replaced_alone(spark, tmp_path):
    def page(page_id, year, start, *sales):
        rows = "".join(f"<row><RCPT_YR>{year}</RCPT_YR><BLDG_NM>{n}</BLDG_NM><CTRT_DAY>20240101</CTRT_DAY><THING_AMT>{p}</THING_AMT><FLR>{f}</FLR></row>" for n, p, f in sales)
        return (page_id, year, start, f"<{SERVICE}><list_total_count>9</list_total_count>{rows}</{SERVICE}>")

    def ingest(*pages):
        data = str(tmp_path / "data")
        spark.createDataFrame(list(pages), "page_id long, year string, start_index long, body string").write.mode("overwrite").parquet(f"{data}/xml_pages.parquet")
        found = xml_year_ingest(spark, data, str(tmp_path / "out")).collect()
        return sorted((r["year"], r["position"], r["BLDG_NM"], r["THING_AMT"]) for r in found)

    first = ingest(page(1, "2023", 1, ("A &amp; B", 10, 1), ("A &amp; B", 20, 1), ("C", 5, -1)), page(2, "2024", 1, ("A &amp; B", 30, 2)))
    assert first == [("2023", 1, "A & B", 10), ("2024", 1, "A & B", 30)]
    again = ingest(page(3, "2024", 1, ("D", 1, 1)), page(4, "2024", 2, ("E", 2, 1)))
    assert again == [("2023", 1, "A & B", 10), ("2024", 1, "D", 1), ("2024", 2, "E", 2)]


def test_chart_of_a_run(spark):
    days = ["2024-01-01", "2024-01-01", None, "2024-01-02", None]
    rows = [(7, i, f"B{i}", day, price, guess) for i, (day, price, guess) in enumerate(zip(days, [10, 20, None, 40, 50], [12.5, 1.0, 2.4, math.nan, 3.0]))]
    rows += [(7, i, "late", f"2024-02-{i}", 1, 1.0) for i in range(10, 15)]
    scan = spark.createDataFrame(rows, "run_id long, seq int, BLDG_NM string, CTRT_DAY string, THING_AMT int, prediction double")
    points = chart_series(scan, 5)
    assert sorted(map(tuple, points.collect())) == [
        (7, 1, 0, "B0", 13, 10, 10, 13), (7, 2, 2, "B2", 2, None, 2, 2), (7, 3, 3, "B3", 0, 40, 0, 40),
    ]
    assert [tuple(r) for r in price_axis_range(points).collect()] == [(7, -1000, 1040)]


SALES = [("x", "APT", 2020, "A", 10), ("x", "APT", 2020, "A", 30), ("x", "APT", 2021, "A", 40), ("y", "VILLA", 2021, "B", None), ("y", None, 2023, "A", 50)]


def test_market_report_has_all_subtotals(spark):
    clean = spark.createDataFrame(SALES, "CGG_NM string, BLDG_USG string, RCPT_YR int, BLDG_NM string, THING_AMT int")
    found = {(r["level"], r["CGG_NM"], r["BLDG_USG"], r["RCPT_YR"]): tuple(r)[4:] for r in market_report(clean).collect()}
    assert len(found) == 1 + 2 + 3 + 3 + 3 + 4 + 4 + 4
    assert found["all", None, None, None] == (5, 10, 50, "32")
    assert found["CGG_NM", "x", None, None] == (3, 10, 40, "27")
    assert found["BLDG_USG", None, None, None] == (1, 50, 50, "50")
    assert found["BLDG_USG+RCPT_YR", None, "VILLA", 2021] == (1, None, None, None)
    assert found["CGG_NM+BLDG_USG+RCPT_YR", "x", "APT", 2020] == (2, 10, 30, "20")


def test_price_changes_of_a_building(spark):
    clean = spark.createDataFrame(SALES, "CGG_NM string, BLDG_USG string, RCPT_YR int, BLDG_NM string, THING_AMT int")
    # From a median of 20 to one of 40; 2023 has no year before it.
    assert [tuple(r) for r in price_change_by_building(clean).collect()] == [("A", 2021, 1, 40.0, 20.0, 100.0)]


def test_comparable_sales_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(comparables, "GROUP_ROWS", 20)
    monkeypatch.setattr(comparables, "DISTANCES", 100)
    rng = random.Random(8)

    def made(n):
        def day():
            return dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(900))

        rows = [(i, rng.choice(["x", "y", None]), "APT", day(), rng.randrange(99), [rng.randrange(4) * 1.5, float(rng.randrange(3)), 7.0]) for i in range(n)]
        return rows + [(n, "x", "APT", None, 1, [0.0, 0.0, 7.0]), (n + 1, "x", None, dt.date(2021, 1, 1), 1, [0.0, 0.0, 7.0])]

    schema = "row_id long, CGG_NM string, BLDG_USG string, CTRT_DAY date, THING_AMT int, features array<double>"
    new, old = made(60), made(200)
    spread = [math.sqrt(sum((r[5][i] - sum(q[5][i] for q in old) / len(old)) ** 2 for r in old) / len(old)) for i in range(3)]
    expected = []
    for i, district, use, day, _, at in new:
        near = [
            (round(math.sqrt(sum(((a - b) / s) ** 2 for a, b, s in zip(at, there, spread) if s)), 6), -sold.toordinal(), j, sold, price)
            for j, d, u, sold, price, there in old
            if district and use and day and sold and (d, u) == (district, use) and 1 <= (day - sold).days <= 365
        ]
        expected += [(i, rank, j, sold, price, distance) for rank, (distance, _, j, sold, price) in enumerate(sorted(near)[:5], 1)]
    found = comparables.comparable_sales(spark.createDataFrame(new, schema), spark.createDataFrame(old, schema))
    found = sorted(map(tuple, found.collect()))
    assert [r[:5] for r in found] == [r[:5] for r in sorted(expected)] and len(found) > 100
    assert [r[5] for r in found] == pytest.approx([r[5] for r in sorted(expected)], abs=1e-6)


def test_comparable_sales_look_at_near_candidates_only(monkeypatch):
    """The search in one large group compares each sale with a small share of the earlier ones."""
    rng, looked, distances = np.random.default_rng(3), [], comparables._distances

    def counted(places, others):
        looked.append(len(places) * len(others))
        return distances(places, others)

    def made(n, since):
        day = pa.array(rng.integers(since, since + 365, n).astype("int32"))
        return pa.table({"row_id": np.arange(n), "day": day, "THING_AMT": day, "spot": pa.array(list(rng.normal(size=(n, 3))))})

    monkeypatch.setattr(comparables, "_distances", counted)
    found = comparables._nearest(made(2_000, 365), made(50_000, 182), 5, 365)
    assert found.num_rows == 5 * 2_000
    assert sum(looked) < 2_000 * 50_000 / 5


def test_cleaning_an_empty_table(spark):
    nothing = spark.createDataFrame([], "row_id long, " + ", ".join(f"{f} string" for f in RAW_FIELDS))
    assert clean_transactions(nothing).where(F.lit(True)).count() == 0
