"""Hand-built rows that pin the typing, cleaning, rounding and paging rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hanok.functions import format_price, lenient_float, lenient_int, parse_contract_date, round_prediction
from hanok.operators import cleaning, dashboard, reports, summaries
from hanok.schema import RAW_FIELDS


def _one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_integer_rule(spark):
    values = ["3.0", "3.9", "-1.0", " 7 ", "", "abc", "1,200", "1e3", "3000000000", "B1", None, "+4", "-0.5"]
    assert _one_column(spark, values, lenient_int) == [3, 3, -1, 7, None, None, None, None, None, None, None, 4, 0]


def test_float_rule(spark):
    got = _one_column(spark, ["84.97", " 59.5 ", "", "1e3", "n/a", None], lenient_float)
    assert got[0] == pytest.approx(84.97000122070312, abs=0) and got[1] == 59.5
    assert got[2:] == [None, None, None, None]


def test_date_rule(spark):
    values = ["20250110", "", "20250230", "2025011", "202501011", "2025-01-01", " 20250110", None, "20240229"]
    assert _one_column(spark, values, parse_contract_date) == [
        dt.date(2025, 1, 10), None, None, None, None, None, None, None, dt.date(2024, 2, 29)
    ]


def test_price_text(spark):
    assert _one_column(spark, [1234.5, 1235.5, 86815.2, None], format_price, "double") == ["1,234", "1,236", "86,815", None]


def test_prediction_rounding(spark):
    values = [2.5, -2.5, -0.4, float("nan"), None, 0.0, 179775.5]
    assert _one_column(spark, values, round_prediction, "double") == [3, -3, 0, 0, 0, 0, 179776]


def _raw(spark, rows):
    full = []
    for r in rows:
        rec = {f: "x" for f in RAW_FIELDS}
        rec.update(r)
        full.append(tuple([rec["row_id"]] + [rec[f] for f in RAW_FIELDS]))
    schema = "row_id long, " + ", ".join(f"{f} string" for f in RAW_FIELDS)
    return spark.createDataFrame(full, schema)


EDGE_ROWS = [
    dict(row_id=1, BLDG_NM="한빛", CTRT_DAY="20250110", THING_AMT="1234", ARCH_AREA="84.97", FLR="3.0", ARCH_YR="2001", BLDG_USG="apartment"),
    dict(row_id=2, BLDG_NM="한빛", CTRT_DAY="20250110", THING_AMT="9999", ARCH_AREA="59.5", FLR="7", ARCH_YR="2001", BLDG_USG="apartment"),
    dict(row_id=3, BLDG_NM="B", CTRT_DAY="20250110", THING_AMT="5000", ARCH_AREA="40", FLR="-1", ARCH_YR="1990", BLDG_USG="apartment"),
    dict(row_id=4, BLDG_NM="B", CTRT_DAY="20250110", THING_AMT="6000", ARCH_AREA="40", FLR="2", ARCH_YR="1990", BLDG_USG="apartment"),
    dict(row_id=5, BLDG_NM="C", CTRT_DAY="20250111", THING_AMT="1235", ARCH_AREA="30", FLR="-2", ARCH_YR="1995", BLDG_USG="apartment"),
    dict(row_id=6, BLDG_NM=None, CTRT_DAY="20250112", THING_AMT="800", ARCH_AREA="25", FLR="1", ARCH_YR="1988", BLDG_USG="villa"),
    dict(row_id=7, BLDG_NM="", CTRT_DAY="20250112", THING_AMT="2000", ARCH_AREA="45", FLR="0", ARCH_YR="2010", BLDG_USG="villa"),
    dict(row_id=8, BLDG_NM="D", CTRT_DAY="20250113", THING_AMT="900", ARCH_AREA="33", FLR=None, ARCH_YR="2005", BLDG_USG="villa"),
    dict(row_id=9, BLDG_NM="E", CTRT_DAY="20250230", THING_AMT="3000", ARCH_AREA="50", FLR="4", ARCH_YR="2015", BLDG_USG="villa"),
    dict(row_id=10, BLDG_NM="E", CTRT_DAY="", THING_AMT="3500", ARCH_AREA="50", FLR="5", ARCH_YR="2015", BLDG_USG="villa"),
    dict(row_id=11, BLDG_NM="F", CTRT_DAY="20250114", THING_AMT="1,200", ARCH_AREA="20", FLR="9", ARCH_YR="2020", BLDG_USG="studio"),
    dict(row_id=12, BLDG_NM="G", CTRT_DAY="20250115", THING_AMT="700", ARCH_AREA="18", FLR="2", ARCH_YR="", BLDG_USG=None),
    dict(row_id=13, BLDG_NM="H", CTRT_DAY="20250116", THING_AMT="4000", ARCH_AREA="", FLR="6", ARCH_YR="2018", BLDG_USG="villa"),
]


def test_cleaning_does_not_depend_on_partitioning(spark):
    raw = _raw(spark, EDGE_ROWS)
    base = sorted(map(tuple, cleaning.clean_transactions(raw).collect()))
    for n in (1, 3, 7):
        shuffled = raw.repartition(n).orderBy(F.rand(n))
        assert sorted(map(tuple, cleaning.clean_transactions(shuffled).collect())) == base


def test_dedup_is_idempotent(spark, odd_dir):
    typed = cleaning.cast_numeric_columns(spark.read.parquet(f"{odd_dir}/deal_records.parquet"))
    once = cleaning.dedup_transactions(typed)
    twice = cleaning.dedup_transactions(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_pages_cover_every_row_once(spark):
    df = spark.range(0, 37).withColumnRenamed("id", "row_id")
    seen = []
    for page in range(1, 6):
        seen += [(r["position"], r["row_id"]) for r in reports.page_rows(df, page, 10).collect()]
    assert seen == [(i + 1, i) for i in range(37)]
    assert reports.page_rows(df, 9, 10).count() == 0
    with pytest.raises(ValueError):
        reports.page_rows(df, 0, 10)


def test_page_count_rule(spark):
    for n, pages in [(10, 1), (11, 2), (1, 1)]:
        df = spark.range(n).select(F.lit(1).alias("run_id"))
        assert reports.page_count(df, "run_id").first()["pages"] == pages


def test_blank_search_is_an_error(spark):
    clean = cleaning.clean_transactions(_raw(spark, EDGE_ROWS))
    with pytest.raises(ValueError):
        cleaning.search_transactions(clean, building="   ")
    got = cleaning.search_transactions(clean, day="20250111").collect()
    assert [r["row_id"] for r in got] == [5]


def test_chart_band_is_ordered(spark, odd_dir):
    from hanok.plans import dashboard as jobs

    pts = dashboard.chart_series_all_dates(jobs.scanned(spark, odd_dir))
    assert pts.where(F.col("low") > F.col("high")).count() == 0


def test_quantiles_are_values_near_their_rank(spark, sf_dir):
    from hanok.plans import records as jobs

    clean = jobs.cleaned(spark, sf_dir)
    got = {r["BLDG_USG"]: r for r in summaries.price_quantiles_by_usage(clean).collect()}
    prices = {}
    for r in clean.where(F.col("THING_AMT").isNotNull()).select("BLDG_USG", "THING_AMT").collect():
        prices.setdefault(r[0], []).append(r[1])
    assert set(got) == set(prices)
    for use, vals in prices.items():
        vals.sort()
        n = len(vals)
        assert got[use]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[use][col]
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (use, col)
            assert min(abs(p - q * n) for p in positions) <= max(1.0, 0.01 * n), (use, col)


def test_prediction_json_files_round_trip(spark, odd_dir, tmp_path):
    from hanok.plans import dashboard as jobs
    from hanok.sources.predictions import read_prediction_json

    lines = jobs.json_export(spark, odd_dir)
    path = str(tmp_path / "lines")
    lines.select("line").write.text(path)
    back = read_prediction_json(spark, path)
    want = jobs.json_records_scan(spark, odd_dir).select(*back.columns)
    want = want.withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction")))
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, map(tuple, want.collect())))


def test_raw_schema_is_conformed_by_name(spark):
    from hanok.sources.feed import conform_raw_schema

    df = spark.createDataFrame([(1, 2016, "a", "extra")], "row_id long, RCPT_YR int, BLDG_NM string, OTHER string")
    got = conform_raw_schema(df)
    assert got.columns == ["row_id", *RAW_FIELDS]
    row = got.first()
    assert row["RCPT_YR"] == "2016" and row["BLDG_NM"] == "a" and row["FLR"] is None


def test_variant_load_counts_rejects(spark, tmp_path):
    import json as _json

    from hanok.sinks.files import load_variant_table
    from hanok.sources.predictions import variant_table_scan

    path = tmp_path / "lines"
    path.mkdir()
    lines = ['{"RCPT_YR": 2020, "BLDG_NM": "가", "prediction": 1.5}', '{"RCPT_YR": 2021, "prediction": NaN}', "[1]"]
    (path / "part.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    report = load_variant_table(spark, str(path), "variant_check", str(tmp_path / "table")).first()
    assert (report["loaded"], report["rejected"]) == (2, 1)
    rows = variant_table_scan(spark, "variant_check").collect()
    assert sorted((r["RCPT_YR"], r["BLDG_NM"]) for r in rows if r["RCPT_YR"]) == [(2020, "가")]
    assert _json.loads(lines[0])["prediction"] == 1.5


def test_hot_key_collapses_before_the_shuffle(spark):
    # Made-up records: one (building, day) key holds a third of all rows.
    n = 3000
    raw = spark.range(n).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("B"), F.col("id").cast("string"))).alias("BLDG_NM"),
        F.lit("20250110").alias("CTRT_DAY"),
    )
    for f in RAW_FIELDS:
        if f not in ("BLDG_NM", "CTRT_DAY"):
            raw = raw.withColumn(f, F.lit("1"))
    raw = raw.select("row_id", *RAW_FIELDS).repartition(6)
    typed = cleaning.cast_numeric_columns(raw)
    kept = cleaning.dedup_transactions(typed)
    hot = kept.where(F.col("BLDG_NM") == "HOT").collect()
    assert [r["row_id"] for r in hot] == [0]
    assert kept.count() == 1 + (n - n // 3)
    # The plan limits every key's rows on the map side, before the shuffle.
    import contextlib
    import io

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        kept.explain()
    assert "WindowGroupLimit" in text.getvalue() and "Partial" in text.getvalue()
