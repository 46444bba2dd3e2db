"""Web archives, quotation linking and source mixing."""

import functools
import gzip
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from hanok.llm import mixture, quotations, warc


def test_archive_round_trip(spark, tmp_path):
    large = "<p>é" * 50_000
    rows = [(1, "http://a/1", "x" * 100), (2, "http://a/2", "x" * 100), (3, None, "short"), (4, "http://b/\r\nX: y", "short"),
            (5, "http://b/5", None), (6, "http://b/6", large), (7, "http://b/7", large), (8, "http://b/8", "a\r\n\r\nb")]
    path = f"file:{tmp_path}/archives"
    warc.archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {int(r.record_id.split(":")[-1]): r for r in warc.read_warc(spark, path).collect()}
    for page, _, html in rows:
        body = (html or "").encode()
        assert found[page].payload_length == len(body)
        assert found[page].payload_digest == "sha256:" + hashlib.sha256(body).hexdigest()
        assert found[page].payload == (None if page in (2, 7) else body)
    assert {p: r.refers_to for p, r in found.items() if r.record_type == "revisit"} == {2: "urn:page:1", 7: "urn:page:6"}
    only = warc.read_warc(spark, path, payload=False).where("record_type = 'response' AND target_uri LIKE 'http://b/%'")
    assert sorted(r.payload_length for r in only.collect()) == [0, 5, 6, 200_000 + 50_000]
    assert only.where("payload IS NOT NULL").isEmpty()


def test_archives_from_elsewhere(spark, tmp_path):
    """Members without a length in their gzip header are read and skipped too."""
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:x:{}>\r\nContent-Length: {}\r\n\r\n"
    body = b"HTTP/1.1 200 OK\r\n\r\n" + bytes(range(256)) * 1000
    with open(tmp_path / "a.warc.gz", "wb") as file:
        for i, kind in enumerate(("warcinfo", "response", "response")):
            file.write(gzip.compress(head.format(kind, i, len(body)).encode() + body + b"\r\n\r\n"))
    found = warc.read_warc(spark, str(tmp_path)).where("record_type = 'response'").collect()
    assert [r.record_id for r in found] == ["urn:x:1", "urn:x:2"]
    assert found[1].payload == body[19:]


def test_records_of_other_kinds_and_cases(spark, tmp_path):
    """Made-up records: lower-case header names, blocks that are no HTTP messages, and a revisit with a length."""
    http = "HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n"
    records = [
        ("conversion", "text/plain", "first part\r\n\r\nsecond part"),
        ("resource", "text/html", "<p>"),
        ("response", "application/http; msgtype=response", http + "some body"),
        ("revisit", "application/http; msgtype=response", http),
        ("metadata", "text/plain", "x" * 200_000),
    ]
    with open(tmp_path / "a.warc.gz", "wb") as file:
        for i, (kind, content, block) in enumerate(records):
            head = f"WARC/1.1\r\nwarc-type: {kind}\r\nWarc-Record-Id: <urn:x:{i}>\r\ncontent-type: {content}\r\ncontent-length: {len(block)}\r\n\r\n"
            file.write(gzip.compress(f"{head}{block}\r\n\r\n".encode()))
    expected = [("conversion", 25, records[0][2]), ("resource", 3, "<p>"), ("response", 9, "some body"), ("revisit", 9, None), ("metadata", 200_000, "x" * 200_000)]
    found = warc.read_warc(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [(r.record_type, r.payload_length, r.payload and r.payload.decode()) for r in found] == expected
    found = warc.read_warc(spark, str(tmp_path), payload=False).orderBy("record_id").collect()
    assert [(r.record_type, r.payload_length, r.payload) for r in found] == [(kind, n, None) for kind, n, _ in expected]


def test_archives_of_no_pages(spark, tmp_path):
    path = f"file:{tmp_path}/archives"
    warc.archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_warc(spark, path).count() == 0


def test_conversations_from_quotes(spark):
    # Made-up messages: 4 answers 2, 5 answers both 1 and 4, 6 quotes an unknown message.
    rows = [
        (1, "Shall we meet?\nAt noon."),
        (2, "> Shall we  meet?\n> At noon.\n\nYes."),
        (3, "Yes."),
        (4, ">> Shall we meet?\n>> At noon.\n> Yes.\nGood.\n"),
        (5, "> Shall we meet? At noon.\nFine\n>> Yes.\n> Good.\nAgreed"),
        (6, "> who knows\nnobody"),
        (7, None),
        (8, ""),
    ]
    found = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, None, 0, "Shall we meet?\nAt noon."),
        (2, 1, 1, 1, "Yes."),
        (3, 3, None, 0, "Yes."),
        (4, 1, 2, 2, "Good."),
        (5, 1, 4, 3, "Fine\nAgreed"),
        (6, 6, None, 0, "nobody"),
        (7, 7, None, 0, None),
        (8, 8, None, 0, ""),
    ]


def test_partly_quoted_messages(spark):
    # Made-up messages: 3 leaves out the deeper quote, 4 quotes one paragraph, 5 and 6 answer a missing
    # and a blank message, 9 is told from 8 by the deeper quote, 11 quotes part of it.
    rows = [
        (1, "Shall we meet?\n\nI have the plans.\n\nAnn"),
        (2, "> Shall we meet?\n>\n> I have the plans.\n>\n> Ann\nYes, at noon."),
        (3, "> Yes, at noon.\nFine."),
        (4, "> I have the plans.\nWhich ones?"),
        (5, ">> Yes, at noon.\n> This one is lost.\nToo late."),
        (6, ">> Which ones?\n>\nAll of them."),
        (7, "Is it raining?"),
        (8, "> Is it raining?\nNo."),
        (9, "> Which ones?\nNo."),
        (10, ">> Which ones?\n> No.\nWhy?"),
        (11, ">> I have the plans.\n> Yes, at noon.\nGood."),
        (12, ">> Is it raining?\n> All of them.\nWhat?"),
    ]
    found = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string"))
    links = {1: None, 2: 1, 3: 2, 4: 1, 5: 2, 6: 4, 7: None, 8: 7, 9: 4, 10: 9, 11: 2, 12: 7}
    assert {r.message_id: r.reply_to for r in found.collect()} == links


def test_mixture(spark):
    sizes = {"large": 900, "small": 100, None: 50}
    rows = [(i, "abcd" * 10, source, 10) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").withColumn("place", F.lit("x"))
    mix = functools.partial(mixture.mix, n_tokens="size")
    mixed = mix(docs, max_repeats=3.0, block_rows=20)
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert count["large"] == 900 and 148 <= count[None] <= 150 and 100 < count["small"] < 300
    assert mixed.where("pass_no = 0").select("source", "doc_id").distinct().count() == 1050
    cut = mix(docs, max_repeats=None, entropy=0.9, budget=3000.0, block_rows=20)
    assert 290 <= cut.count() <= 300
    assert mix(docs.limit(0)).count() == 0
