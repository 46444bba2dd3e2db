import json

import pytest

from hanok.plans import feed
from hanok.schema import RAW_FIELDS
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (feed.decoded_topic, feed.DECODED_TOPIC_SQL),
    (feed.message_record_dedup, feed.MESSAGE_RECORD_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck_for(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_published_messages_decode_to_the_landed_records(spark, odd_dir):
    msgs = feed.message_publish(spark, odd_dir).collect()
    got = {}
    for m in msgs:
        assert m["key"] is None
        env = json.loads(bytes(m["value"]).decode("utf-8"))
        assert env["start"] == m["start"]
        rows = env["tbLnOpendataRtmsV"]["row"]
        assert len(rows) == m["records"]
        for i, rec in enumerate(rows):
            assert list(rec) == list(RAW_FIELDS)
            got[m["start"] - 1 + i] = tuple(rec[f] for f in RAW_FIELDS)
    landed = spark.read.parquet(f"{odd_dir}/deal_records.parquet").dropDuplicates(["row_id"]).collect()
    want = {r["row_id"]: tuple(r[f] for f in RAW_FIELDS) for r in landed}
    assert got == want
