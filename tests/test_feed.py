import pytest

from hanok.plans import feed
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (feed.json_envelope_rows, feed.JSON_ENVELOPE_ROWS_SQL),
    (feed.feed_page_validation, feed.FEED_PAGE_VALIDATION_SQL),
    (feed.feed_snapshot_merge, feed.FEED_SNAPSHOT_MERGE_SQL),
    (feed.snapshot_change_report, feed.SNAPSHOT_CHANGE_REPORT_SQL),
    (feed.feed_ingest_summary, feed.FEED_INGEST_SUMMARY_SQL),
    (feed.clean_table_year_overwrite, feed.CLEAN_TABLE_YEAR_OVERWRITE_SQL),
    (feed.feed_message_publish, feed.FEED_MESSAGE_PUBLISH_SQL),
    (feed.xml_feed_scan, feed.XML_FEED_SCAN_SQL),
    (feed.xml_year_ingest, feed.XML_YEAR_INGEST_SQL),
    (feed.xml_price_by_usage_year, feed.XML_PRICE_BY_USAGE_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck_for(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)
