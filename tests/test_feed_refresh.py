"""The scheduled refresh over a small feed in a local folder; its records and key are made up for the tests."""

import json
import os

import pytest

from hanok.__main__ import main
from hanok.plans.feed import feed_ingest, refresh_from_feed
from hanok.schema import RAW_FIELDS, SERVICE

KEY = "MADEUPKEY456"


def serve(root, first, last, *sales):
    folder = root / KEY / "json" / SERVICE / str(first) / str(last)
    folder.mkdir(parents=True, exist_ok=True)
    rows = [{**dict.fromkeys(RAW_FIELDS), "RCPT_YR": "2024", "BLDG_NM": n, "CTRT_DAY": d, "THING_AMT": p, "FLR": f} for n, d, p, f in sales]
    (folder / "index.json").write_text(json.dumps({SERVICE: {"note": f"asked by {KEY}", "row": rows}}), encoding="utf-8")


@pytest.fixture()
def feed(tmp_path):
    root = tmp_path / "feed"
    serve(root, 1, 2, ("A", "20240101", "10", "1"), ("A", "20240101", "99", "1"))
    serve(root, 3, 4, ("B", "20240101", "30", "2"), ("C", "20240101", "40", "-1"))
    serve(root, 5, 6, ("D", "20240101", "50", "-1"))
    return root


def files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_refresh_lands_cleans_and_summarises(spark, feed, tmp_path):
    out = str(tmp_path / "out")
    for _ in range(2):  # a second run over the same feed leaves the same tables
        pages = refresh_from_feed(spark, f"file://{feed}/", 5, out, KEY, page_size=2)
        assert sorted(map(tuple, pages.collect())) == [(1, 2, 2, 1), (3, 4, 2, 1), (5, 6, 1, 0)]
        landed = spark.read.parquet(f"{out}/feed_pages.parquet")
        assert landed.count() == 3 and landed.select("snapshot_id").distinct().count() == 1
        assert spark.read.parquet(f"{out}/clean_transactions").count() == 2
        assert spark.read.parquet(f"{out}/topic").count() == 3
    assert not [r for r in landed.collect() if KEY in str(r)]
    summary = feed_ingest(spark, out, str(tmp_path / "ingest"))
    assert [tuple(r) for r in summary.collect()] == [(None, 10, 30, "20")]


def test_a_failed_page_changes_no_table(spark, feed, tmp_path):
    out = str(tmp_path / "out")
    refresh_from_feed(spark, f"file://{feed}/", 5, out, KEY, page_size=2)
    before = files(out)
    (feed / KEY / "json" / SERVICE / "3" / "4" / "index.json").write_text('{"RESULT": "busy"}')
    with pytest.raises(Exception, match="page 3-4 failed") as error:
        refresh_from_feed(spark, f"file://{feed}/", 5, out, KEY, page_size=2, retries=0)
    assert KEY not in str(error.value)
    assert files(out) == before


def test_refresh_command(spark, tmp_path, monkeypatch, capsys):
    root, out = tmp_path / "feed", tmp_path / "out"
    serve(root, 1, 1000, ("A", "20240101", "10", "1"))
    monkeypatch.setenv("FEED_KEY", KEY)
    main(["fetch-feed", "--feed", f"file://{root}/", "--end", "1", "--out", str(out), "--key-variable", "FEED_KEY"])
    assert "1 pages" in capsys.readouterr().out
    main(["publish-pages", "--data", str(out), "--target", str(tmp_path / "topic"), "--format", "json"])
    assert spark.read.json(str(tmp_path / "topic")).count() == 1
