"""Removal of word sequences that repeat earlier text, in whole collections.

Repeats are searched level by level, doubling the length: only where a short
window of words repeats is one of twice the length looked at.

* The first level takes windows of a quarter of the length.  Of these, one is
  chosen in every full-length window: the one with the smallest hash.  Equal
  full-length windows choose alike, so looking at the chosen ones loses nothing
  and leaves about a tenth of all positions.
* The second level extends the windows that repeat to half of the length, to
  the left and to the right.
* The third looks at full-length windows around those that still repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hanok.llm.tables import discard, repeated_keys, stored
from hanok.llm.words import BASES, mix, range_hashes, window_hashes, word_hashes, word_spans

_FIELDS = {"doc_id": "long", "at": "int", "size": "int", "one": "long", "two": "long"}


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window`` words whose sequence also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or in the same
    document at an earlier word.  Windows are judged on the whole input, not on
    what is left.  Words are runs of characters other than ASCII white space.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining
    words joined by single spaces).  A null text has no words.  Each row gives
    one row.  ``doc_id`` is taken to identify a document: rows that repeat both
    id and text are not repeats of each other, and words found in one of
    several texts under one id are removed from all of them.
    """
    if window % 4 or window < 4:
        raise ValueError("window must be a multiple of 4")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    quarter, half = window // 4, window // 2

    def chosen(words: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes = window_hashes(words, quarter)
        at = np.unique(_anchors(hashes, window - quarter + 1))
        return at, np.full(len(at), 0), hashes[at]

    anchors = stored(_search(documents, chosen), "repeats")
    marked = _marks(anchors, ["one"])
    candidates = stored(documents.join(marked, "doc_id"), "repeats")
    discard(anchors)

    def extended(words: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes = window_hashes(words, half)
        left, right = marks[marks >= half - quarter], marks[marks < len(hashes)]
        sides = np.repeat([0, 1], [len(left), len(right)])
        return np.concatenate((left, right)), sides, np.concatenate((hashes[left - (half - quarter)], hashes[right]))

    halves = stored(_search(candidates, extended), "repeats")
    marked = stored(_marks(halves, ["one", "size"], "at * 2 + size"), "repeats")
    discard(halves)
    texts = candidates.drop("marks")

    def around(words: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs of neighbouring windows that chose the same short window."""
        anchor = _anchors(window_hashes(words, quarter), window - quarter + 1)
        repeats = np.zeros((len(words) + 1, 2), dtype=bool)
        repeats[marks // 2, marks % 2] = True
        offset = anchor - np.arange(len(anchor))
        alive = repeats[anchor, 0] | (offset < half - quarter)
        alive &= repeats[anchor, 1] | (offset > window - half)
        starts = np.flatnonzero(alive)
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (np.diff(starts) > 1) | (np.diff(anchor[starts]) != 0)
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(starts)))
        at = starts[first]
        return at, size, *(range_hashes(words, at, at + size - 1 + window, base) for base in BASES)

    runs = stored(_search(texts.join(marked, "doc_id"), around), "repeats")
    keys = ["one", "two", "size"]
    firsts = stored(runs.groupBy(*keys).agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")), "repeats")
    copies = stored(_later(runs, firsts, keys), "repeats")
    discard(runs)

    def single(words: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, ...]:
        at, size = marks >> 32, marks & 0xFFFFFFFF
        at = np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())
        return at, np.ones(len(at), dtype=np.int64), *(window_hashes(words, window, base)[at] for base in BASES)

    spans = firsts.select("first.*", (F.shiftleft(F.col("first.at").cast("long"), 32) + F.col("size")).alias("mark"))
    spans = spans.groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))
    windows = stored(_search(texts.join(spans, "doc_id"), single), "repeats")
    discard(candidates, firsts)
    keys = ["one", "two"]
    firsts = windows.groupBy(*keys).agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    firsts = stored(firsts.where("n > 1"), "repeats")
    removed = copies.union(_later(windows, firsts, keys))
    removed = removed.groupBy("doc_id").agg(F.collect_list("at").alias("at"), F.collect_list("size").alias("size"))
    removed = stored(removed, "repeats")
    discard(windows, firsts, copies)
    found = documents.join(removed, "doc_id", "left").select("doc_id", "text", "at", "size")
    return found.mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept string")


def _anchors(hashes: np.ndarray, choices: int) -> np.ndarray:
    """For each full-length window, the position of the short window with the smallest hash in it."""
    if len(hashes) < choices:
        return np.zeros(0, dtype=np.int64)
    options = np.lib.stride_tricks.sliding_window_view(mix(hashes), choices)
    return options.argmin(axis=1) + np.arange(len(options))


def _search(documents: DataFrame, find: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]) -> DataFrame:
    """Rows ``doc_id``, ``at``, ``size`` and one or two hashes that ``find`` returns for a document's word hashes and marks."""
    has_marks = "marks" in documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for i, text in enumerate(batch.column("text")):
                data = (text.as_py() or "").encode()
                marks = batch.column("marks")[i].values.to_numpy() if has_marks else np.zeros(0, dtype=np.int64)
                own = find(word_hashes(data, *word_spans(data)), marks.astype(np.int64))
                ids.append(np.full(len(own[0]), batch.column("doc_id")[i].as_py() or 0))
                found.append(own if len(own) == 4 else (*own, np.zeros(len(own[0]), dtype=np.uint64)))
            at, size, one, two = map(np.concatenate, zip(*found))
            columns = np.concatenate(ids), at.astype(np.int32), size.astype(np.int32), one.view(np.int64), two.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=list(_FIELDS))

    rows = documents.where("doc_id IS NOT NULL AND text IS NOT NULL")
    return rows.mapInArrow(run, ", ".join(f"{k} {v}" for k, v in _FIELDS.items()))


def _marks(rows: DataFrame, keys: list[str], mark: str = "at") -> DataFrame:
    """Per document, the marks of the rows whose hash occurs more than once."""
    repeated = stored(repeated_keys(rows, keys).select(*keys), "repeats")
    found = rows.select(*keys, "doc_id", F.expr(mark).alias("mark")).join(repeated, keys)
    return found.groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))


def _later(rows: DataFrame, firsts: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that repeat an earlier one."""
    repeated = firsts.where("n > 1").select(*keys, F.col("first.doc_id").alias("_doc"), F.col("first.at").alias("_at"))
    found = rows.join(repeated, keys).where("doc_id != _doc OR at != _at")
    return found.select("doc_id", "at", "size")


def _cut(window: int):
    """Leave out the words covered by the windows that start at ``at``, ``size`` of them in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, kept = [], [], []
            for text, at, size in zip(*(batch.column(c) for c in ("text", "at", "size"))):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if at.is_valid and words:
                    starts = at.values.to_numpy().astype(np.int64)
                    turns = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(turns, starts, 1)
                    np.add.at(turns, np.minimum(starts + size.values.to_numpy() - 1 + window, len(words)), -1)
                    words = list(compress(words, np.cumsum(turns[:-1]) == 0))
                gone.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    return run
