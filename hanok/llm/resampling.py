"""Importance resampling of documents towards a target distribution.

Texts are reduced to hashed runs of words.  A bucket of the hash is worth as
much as it is more frequent in the target than in the documents; a document
weighs the mean of its buckets.  Adding Gumbel noise to the weights and taking
the highest sums draws documents without replacement, in proportion to their
weights' exponentials.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hanok.llm.tables import stored
from hanok.llm.terms import Terms, byte_set, find_terms, text_portions

#: Digits, a-z (after lower-casing) and all characters beyond ASCII.
WORD_BYTES = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

#: Features longer than this are hashed one by one: a column would serve few of them.
_WIDEST = 256


def _crc_steps() -> np.ndarray:
    """The CRC-32 of each single byte value: eight shifts by the reversed polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_STEPS = _crc_steps()


def crc32_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of many spans of ``data``.

    Spans of equal length form a matrix of bytes, one row per span; a step
    through its columns updates the CRCs of all rows together.
    """
    found = np.empty(len(starts), dtype=np.uint32)
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
        rows = order[first:last]
        length = int(lengths[rows[0]])
        if length > _WIDEST:
            found[rows] = [zlib.crc32(data[s : s + length]) for s in starts[rows].tolist()]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(data, length)[starts[rows]]
        crc = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = _STEPS[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        found[rows] = ~crc
    return found


def _spaced(terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """The words joined by single spaces, and where each starts (one more entry: the end)."""
    keep = np.zeros(len(terms.data) + 1, dtype=np.int8)
    keep[terms.starts] = 1
    keep[terms.ends + 1] -= 1
    data = terms.data.copy()
    data[terms.ends] = ord(" ")
    starts = np.zeros(len(terms.starts) + 1, dtype=np.int64)
    np.cumsum(terms.ends - terms.starts + 1, out=starts[1:])
    return data[np.cumsum(keep[:-1], dtype=np.int8).astype(bool)], starts


def feature_buckets(terms: Terms, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words: the text and the hash bucket of every run.

    Only distinct runs are hashed.  Equal words are found by their bytes and
    equal runs by their words' numbers, so no two runs are ever confused.
    """
    data, starts = _spaced(terms)
    if len(starts) == 1:
        return
    spans = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]
    )
    words = spans.dictionary_encode()
    number, kinds = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
    runs = number
    for size in range(1, longest + 1):
        first = np.arange(len(runs))
        example = np.empty(int(runs.max(initial=-1)) + 1, dtype=np.int64)
        example[runs] = first
        crc = crc32_spans(data, starts[example], starts[example + size] - 1 - starts[example])
        yield terms.row[: len(runs)][_whole(terms.row, size)], (crc % np.uint32(buckets))[runs][_whole(terms.row, size)]
        if size < longest:
            longer = runs[:-1] * kinds + number[size:]
            runs = pa.array(longer).dictionary_encode().indices.to_numpy().astype(np.int64)


def _whole(row: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words lie within one text."""
    return row[: len(row) - size + 1] == row[size - 1 :]


def bucket_counts(texts: DataFrame, longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """How many features of all ``texts`` fall into each bucket: ``bucket``, ``n``; empty buckets are left out."""
    schema = pa.schema([("bucket", pa.int32()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for _, part in text_portions(batches):
            for _, found in feature_buckets(find_terms(part, WORD_BYTES), longest, buckets):
                counts += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(counts[filled])], schema=schema)

    found = texts.select("text").mapInArrow(run, "bucket int, n long")
    return found.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000) -> np.ndarray:
    """Log ratio, in thousandths, of each bucket's smoothed share in ``target`` to that in ``documents``."""

    def counts(texts: DataFrame) -> np.ndarray:
        found = np.zeros(buckets, dtype=np.int64)
        for bucket, n in bucket_counts(texts, longest, buckets).collect():  # one row per bucket at most
            found[bucket] = n
        return found

    s, t = counts(documents), counts(target)
    total_s, total_t = float(s.sum() + buckets), float(t.sum() + buckets)
    ratios = (t + 1.0) * total_s / ((s + 1.0) * total_t)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], dtype=np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray, longest: int = 2) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of each text's features."""
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "n_words", "n_features", "weight")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in text_portions(batches):
            terms = find_terms(part, WORD_BYTES)
            n_words = np.bincount(terms.row, minlength=len(part))
            features, total = np.zeros(len(part), dtype=np.int64), np.zeros(len(part))
            for row, found in feature_buckets(terms, longest, len(gains)):
                features += np.bincount(row, minlength=len(part))
                total += np.bincount(row, weights=gains[found], minlength=len(part))  # whole numbers, exact in doubles
            weight = total.astype(np.int64) // np.maximum(features, 1)
            columns = [rows.column("doc_id"), *(pa.array(a.astype(np.int64)) for a in (n_words, features, weight))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, preferring those that resemble ``target``.

    Both tables need a column ``text``, ``documents`` also ``doc_id``; others
    are ignored.  Returns one row per document: ``doc_id``, ``n_features``,
    ``weight``, ``score`` (weight plus noise, which depends on the id and the
    seed alone) and ``rank``, from 1 for the highest score and null for
    documents not drawn.  Ties go to the smaller id.  Null and empty texts have
    no features and weight 0; a null id draws its noise from the empty text.  An empty table gives an
    empty result; an empty ``target`` makes all texts nearly alike.

    Scores are whole numbers from a narrow range, however many documents there
    are.  So a table of how often each occurs tells every score's ranks, and
    no task sorts more than the documents of one score.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(drawn)))
    weighed = document_weights(documents, bucket_gains(documents, target, longest, buckets), longest)
    scored = stored(weighed.withColumn("score", (F.col("weight") + noise).cast("long")), "resampling")

    long_enough = F.col("n_words") >= min_words
    per_score = scored.where(long_enough).groupBy("score").agg(F.count("*").alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per_score = per_score.select(
        "score", F.coalesce(higher, F.lit(0)).alias("higher"), F.floor(F.sum("n").over(everything) * percent / 100).alias("wanted")
    )
    per_score = stored(per_score.where("higher < wanted"), "resampling")

    near = scored.join(per_score, "score", "left").withColumn("_near", long_enough & F.col("higher").isNotNull())
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = near.where("_near").select(*columns, F.when(place <= F.col("wanted"), place).cast("long").alias("rank"))
    return ranked.union(near.where("NOT _near").select(*columns, F.lit(None).cast("long").alias("rank")))
