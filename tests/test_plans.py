"""The physical plans have the shape the jobs rely on at scale."""

import contextlib
import io
import re
import sys

import pytest

from hanok.operators import cleaning, reports
from hanok.plans import feed, records, summaries
from hanok.sinks.files import read_clean_table, store_clean_table
from hanok.sources.tables import deal_records


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_dedup_limits_groups_before_the_shuffle(spark, sf_dir):
    text = plan(records.dedup_transactions(spark, sf_dir))
    partial = re.findall(r"\((\d+)\) WindowGroupLimit\nInput[^\n]*\nArguments: [^\n]*Partial", text)
    exchange = re.findall(r"\((\d+)\) Exchange\nInput[^\n]*\nArguments: hashpartitioning\([^\n]*BLDG_NM", text)
    assert partial and exchange
    # Formatted plans number operators from the scan upward.
    assert int(partial[0]) < int(exchange[0])


def test_summary_aggregates_partially_and_prunes_columns(spark, sf_dir):
    text = plan(summaries.price_by_usage(spark, sf_dir))
    assert "partial_min" in text and "partial_avg" in text
    scan = text[text.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "ARCH_AREA" not in read_schema and "DCLR_SE" not in read_schema
    assert "IsNotNull(BLDG_NM)" in text


def test_first_rows_is_a_top_k(spark, sf_dir):
    text = plan(reports.first_rows(cleaning.clean_transactions(deal_records(spark, sf_dir)), 10))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text


def test_year_filter_prunes_partitions(spark, sf_dir, tmp_path):
    path = str(tmp_path / "clean")
    store_clean_table(cleaning.clean_transactions(deal_records(spark, sf_dir)), path)
    text = plan(cleaning.filter_year(read_clean_table(spark, path), 2024))
    assert "PartitionFilters: [isnotnull(RCPT_YR" in text and "= 2024" in text


def test_building_search_reaches_the_scan(spark, sf_dir):
    text = plan(records.search_transactions(spark, sf_dir))
    assert "StringContains(BLDG_NM," in text


class Stored(Exception):
    """Carries the plan of the rows that a job was about to store."""
