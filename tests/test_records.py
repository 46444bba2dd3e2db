import pytest

from hanok.plans import records, summaries
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (records.cast_numeric_columns, records.CAST_NUMERIC_COLUMNS_SQL),
    (records.parse_contract_date, records.PARSE_CONTRACT_DATE_SQL),
    (records.dedup_transactions, records.DEDUP_TRANSACTIONS_SQL),
    (records.clean_transactions, records.CLEAN_TRANSACTIONS_SQL),
    (records.filter_floor, records.FILTER_FLOOR_SQL),
    (records.filter_named_buildings, records.FILTER_NAMED_BUILDINGS_SQL),
    (records.filter_build_year, records.FILTER_BUILD_YEAR_SQL),
    (records.filter_year, records.FILTER_YEAR_SQL),
    (records.search_transactions, records.SEARCH_TRANSACTIONS_SQL),
    (records.first_rows, records.FIRST_ROWS_SQL),
    (records.page_rows, records.PAGE_ROWS_SQL),
    (records.first_per_date, records.FIRST_PER_DATE_SQL),
    (summaries.price_by_usage, summaries.PRICE_BY_USAGE_SQL),
    (summaries.price_by_usage_year, summaries.PRICE_BY_USAGE_YEAR_SQL),
    (summaries.price_by_district, summaries.PRICE_BY_DISTRICT_SQL),
    (summaries.distinct_buildings_by_district, summaries.DISTINCT_BUILDINGS_BY_DISTRICT_SQL),
    (summaries.building_search_summary, summaries.BUILDING_SEARCH_SUMMARY_SQL),
    (summaries.price_per_area_by_district, summaries.PRICE_PER_AREA_BY_DISTRICT_SQL),
    (summaries.late_filing_report, summaries.LATE_FILING_REPORT_SQL),
    (summaries.price_trend_by_usage, summaries.PRICE_TREND_BY_USAGE_SQL),
    (summaries.price_change_by_building, summaries.PRICE_CHANGE_BY_BUILDING_SQL),
    (summaries.market_report_refresh, summaries.MARKET_REPORT_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck_for(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_market_report_replaces_the_stored_one(spark, sf_dir, odd_dir, tmp_path):
    summaries.market_report_refresh(spark, odd_dir, str(tmp_path))
    summaries.market_report_refresh(spark, sf_dir, str(tmp_path))
    again = summaries.stored_market_report(spark, str(tmp_path))
    assert_same(again, duck_for(sf_dir), summaries.MARKET_REPORT_REFRESH_SQL)
