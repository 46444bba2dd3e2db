"""A language model over word classes, and its log probability of texts.

Words are put into classes by exchange clustering: each word in turn moves to
the class under which the words around it are most likely.  A text's
probability is then the product, over its words, of the chance that the word's
class follows the class before it, and of the word's share of its class.

Words that make up at least one in ``ONE_IN`` of all tokens are clustered by
themselves.  There can be no more than ``ONE_IN`` of them in a corpus of any
size, so what is known of them fits every task.  Rarer words move together
with all that share their last two bytes.  Their counts stay in a table that
grows with the corpus and is joined with the texts' rare words; as none of
these is frequent, that join has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hanok.llm.tables import discard, stored
from hanok.llm.terms import NOT_SPACE, Terms, find_terms, text_portions
from hanok.llm.words import word_hashes

#: A word is clustered by itself from this share of the tokens on.
ONE_IN = 1 << 17

#: Groups of rare words, by six bits of each of their last two bytes.
ENDINGS = 1 << 12

#: Pseudo-count of the baseline for every word, seen or not.
PRIOR = 0.1


def _hashes(terms: Terms) -> np.ndarray:
    return word_hashes(terms.data, terms.starts, terms.ends).view(np.int64)


def _endings(terms: Terms) -> np.ndarray:
    last = terms.data[terms.ends - 1].astype(np.int32) & 63
    before = np.where(terms.ends - terms.starts > 1, terms.data[terms.ends - 2].astype(np.int32) & 63, 0)
    return before << 6 | last


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash), its ``ending`` and its number of occurrences ``n`` over all texts."""
    schema = pa.schema([("word", pa.int64()), ("ending", pa.int32()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_portions(batches):
            terms = find_terms(part, NOT_SPACE)
            found = pa.array(_hashes(terms)).dictionary_encode()
            numbers = found.indices.to_numpy()
            ending = np.zeros(len(found.dictionary), dtype=np.int32)
            ending[numbers] = _endings(terms)
            counts = np.bincount(numbers, minlength=len(ending))
            yield pa.RecordBatch.from_arrays([found.dictionary, pa.array(ending), pa.array(counts)], schema=schema)

    found = texts.select("text").mapInArrow(run, "word long, ending int, n long")
    return found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass(frozen=True)
class Units:
    """What is clustered: frequent words (sorted hashes with their counts), then groups of rare words, then text ends."""

    words: np.ndarray
    counts: np.ndarray

    @property
    def end(self) -> int:
        return len(self.words) + ENDINGS

    def of(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """The words' hashes and unit numbers."""
        hashes = _hashes(terms)
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        known = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), dtype=bool)
        return hashes, np.where(known, at, len(self.words) + _endings(terms)).astype(np.int32)

    def sequence(self, units: np.ndarray, row: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts' units with an end after each text, the unit before every one, and its text's number."""
        line = np.full(len(units) + texts, self.end, dtype=np.int32)
        line[np.arange(len(units)) + row] = units
        before = np.concatenate(([self.end], line[:-1])).astype(np.int32)
        rows = np.empty(len(line), dtype=np.int64)
        rows[np.arange(len(units)) + row] = row
        rows[np.cumsum(np.bincount(row, minlength=texts) + 1) - 1] = np.arange(texts)
        return line, before, rows


def neighbours(texts: DataFrame, units: Units) -> DataFrame:
    """For every unit, which units stand before and after it and how often.

    One row per ``unit``, with ``near`` (the neighbour, plus the number of units
    if it follows) and ``n``.  A row is no longer than twice the number of units.
    """
    schema = pa.schema([("unit", pa.int32()), ("near", pa.int32()), ("n", pa.int64())])
    size = units.end + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_portions(batches):
            terms = find_terms(part, NOT_SPACE)
            line, before, _ = units.sequence(units.of(terms)[1], terms.row, len(part))
            found = pa.array(before.astype(np.int64) * size + line).dictionary_encode()
            pairs, n = found.dictionary.to_numpy(), np.bincount(found.indices.to_numpy())
            columns = [(pairs // size).astype(np.int32), (pairs % size).astype(np.int32), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    pairs = texts.select("text").mapInArrow(run, "unit int, near int, n long")
    pairs = stored(pairs.groupBy("unit", "near").agg(F.sum("n").alias("n")), "class-model")
    sides = pairs.select("unit", (F.col("near") + size).alias("near"), "n").union(
        pairs.select(F.col("near").alias("unit"), F.col("unit").alias("near"), "n")
    )
    listed = F.collect_list(F.struct("near", "n")).alias("around")
    found = stored(sides.groupBy("unit").agg(listed).select("unit", "around.near", "around.n"), "class-model")
    discard(pairs)
    return found


def _around(batch: pa.RecordBatch, classes: np.ndarray, k: int) -> np.ndarray:
    """Per row of ``neighbours``, how often each class stands before it (first ``k`` columns) and after it."""
    near, n = batch.column("near"), batch.column("n")
    row = np.repeat(np.arange(batch.num_rows), np.diff(near.offsets.to_numpy()))
    both = np.concatenate((classes, classes + k))
    cell = row * (2 * k) + both[near.flatten().to_numpy()]
    return np.bincount(cell, weights=n.flatten().to_numpy(), minlength=batch.num_rows * 2 * k).reshape(-1, 2 * k)


def class_pairs(around: DataFrame, classes: np.ndarray, k: int) -> np.ndarray:
    """How often each class follows each; the driver receives one number per pair of classes."""
    schema = pa.schema([("pair", pa.int32()), ("n", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((k, k))
        for batch in batches:
            np.add.at(found, classes[batch.column("unit").to_numpy()], _around(batch, classes, k)[:, k:])
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(found.ravel()[cells])], schema=schema)

    total = np.zeros(k * k)
    for pair, n in around.mapInArrow(run, "pair int, n double").groupBy("pair").agg(F.sum("n")).collect():
        total[pair] = n
    return total.reshape(k, k)


def _follows(pairs: np.ndarray) -> np.ndarray:
    """Natural log of the chance that a class (column) follows another (row), smoothed by one token's worth."""
    share = pairs.sum(axis=0) / max(pairs.sum(), 1.0)
    share = (share + 1e-9) / (share + 1e-9).sum()
    return np.log((pairs + share) / (pairs.sum(axis=1, keepdims=True) + 1.0))


def _likelihood(pairs: np.ndarray) -> float:
    """The part of the training texts' log probability that depends on the classes."""
    sizes = pairs.sum(axis=0)
    inner = pairs[pairs > 0]
    return float((inner * np.log(inner)).sum() - 2 * (sizes[sizes > 0] * np.log(sizes[sizes > 0])).sum())


def exchange(around: DataFrame, units: Units, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all units, and how often each class follows each.

    Text ends are class 0.  The most frequent words start in classes of their
    own and all others in the last one.  In the first round every unit moves to
    its best class, in later ones every other unit, so that neighbours don't swap
    places.  The search ends after ``rounds``, or when a round improves the
    likelihood by less than a ten-thousandth.
    """
    schema = pa.schema([("unit", pa.int32()), ("class", pa.int32())])
    classes = np.full(units.end + 1, k - 1, dtype=np.int32)
    seeds = np.argsort(-units.counts, kind="stable")[: k - 2]
    classes[seeds] = np.arange(1, len(seeds) + 1)
    classes[units.end] = 0
    pairs = class_pairs(around, classes, k)
    best = (_likelihood(pairs), classes, pairs)

    for turn in range(rounds):
        follows, sizes = _follows(pairs), np.log(np.maximum(pairs.sum(axis=0), 1.0))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            gains = np.concatenate((follows, follows.T))
            for batch in batches:
                seen = _around(batch, classes, k)
                score = seen @ gains - seen[:, k:].sum(axis=1, keepdims=True) * sizes
                score[:, 0] = -np.inf
                chosen = pa.array(score.argmax(axis=1).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("unit"), chosen], schema=schema)

        moved = np.array(around.mapInArrow(run, "unit int, class int").collect(), dtype=np.int32).reshape(-1, 2)
        if turn:
            moved = moved[moved[:, 0] % 2 == turn % 2]
        classes = classes.copy()
        classes[moved[:, 0]] = moved[:, 1]
        classes[units.end] = 0
        pairs = class_pairs(around, classes, k)
        likelihood = _likelihood(pairs)
        gained = likelihood - best[0]
        if gained > 0:
            best = (likelihood, classes, pairs)
        if turn > 1 and gained < 1e-4 * abs(best[0]):
            break
    return best[1], best[2]


@dataclass(frozen=True)
class ClassModel:
    """Everything that scoring needs: a table of word counts, and arrays of bounded size."""

    vocabulary: DataFrame
    tokens: int
    types: int
    ends: int
    units: Units
    classes: np.ndarray
    #: log10 of the chance that a class (column) follows another (row).
    follows: np.ndarray
    #: log10 of a class's part for unseen words, and of what its seen words' counts are multiplied by.
    unseen: np.ndarray
    seen: np.ndarray

    def base(self, count: np.ndarray | Column, log10=np.log10) -> np.ndarray | Column:
        """log10 of a word's smoothed share of all tokens."""
        return log10((count + PRIOR) / (self.tokens + PRIOR * (self.types + 1)))


def fit(texts: DataFrame, classes: int = 64, rounds: int = 8) -> ClassModel:
    """Learn classes and counts from the column ``text`` of all rows; null counts as empty.

    Each class keeps the part of its tokens that are its words seen only once
    for words it hasn't seen (the Good-Turing estimate).
    """
    vocabulary = stored(count_words(texts), "class-model")
    n = F.col("n")
    words, types = vocabulary.agg(F.coalesce(F.sum(n), F.lit(0)), F.count("*")).first()
    ends = texts.count()
    tokens, types = words + ends, types + (ends > 0)
    frequent = vocabulary.where(n * ONE_IN >= tokens).select("word", "n").collect()  # ONE_IN rows at most
    frequent = np.array(sorted(tuple(r) for r in frequent), dtype=np.int64).reshape(-1, 2)
    units = Units(np.ascontiguousarray(frequent[:, 0]), np.ascontiguousarray(frequent[:, 1]))

    around = neighbours(texts, units)
    found, pairs = exchange(around, units, classes, rounds)
    once = np.zeros(classes)
    np.add.at(once, found[: len(units.words)], units.counts == 1)
    rare = vocabulary.where((n == 1) & (n * ONE_IN < tokens)).groupBy("ending").count().collect()  # ENDINGS rows at most
    for ending, n_once in rare:
        once[found[len(units.words) + ending]] += n_once
    new = np.ones(len(found), dtype=bool)
    new[[r[0] for r in around.select("unit").collect()]] = False
    found[new] = once[1:].argmax() + 1  # endings without a word so far go where most rare words are
    discard(around)
    sizes = pairs.sum(axis=0)
    left = np.clip((once + 0.5) / (sizes + 1.0), 1e-6, 0.5)
    return ClassModel(
        vocabulary, tokens, types, ends, units, found, _follows(pairs) / np.log(10.0),
        np.log10(left), np.log10((1 - left) / np.maximum(sizes, 1.0)),
    )


def score(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Log10 probability of every document's whole text under the model and under single words' shares.

    Returns ``doc_id``, ``n_tokens`` (words and the text's end), ``n_known``
    (those seen in training), ``base_score`` and ``score``, one row per row of
    ``documents``.  A null text counts as empty.  A model of no texts knows
    nothing and finds every text certain (both scores 0).
    """
    if not model.tokens:
        certain = F.lit(0.0)
        counted = _with_frequent(documents, model)
        return counted.select("doc_id", "n_tokens", F.lit(0).cast("long").alias("n_known"), certain.alias("base_score"), certain.alias("score"))
    texts = stored(_with_frequent(documents, model), "class-model")
    rare = texts.select("key", F.inline("rare"))
    rare = rare.join(model.vocabulary.select("word", F.col("n").alias("count")), "word", "left")

    def by_class(values: np.ndarray) -> Column:
        return F.array(*[F.lit(v) for v in values.tolist()])[F.col("class")]

    known = F.col("count").isNotNull()
    count = F.coalesce("count", F.lit(0))
    chance = F.when(known, F.log10(count) + by_class(model.seen)).otherwise(by_class(model.unseen))
    sums = rare.groupBy("key").agg(
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("_known"),
        F.sum(F.col("n") * model.base(count, F.log10)).alias("_base"),
        F.sum(F.col("n") * chance).alias("_score"),
    )

    def total(a: str, b: str) -> Column:
        return (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)

    found = texts.drop("rare").join(sums, "key", "left")
    return found.select(
        "doc_id", "n_tokens", total("n_known", "_known"), total("base_score", "_base"), total("score", "_score")
    )


def _with_frequent(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Scores without the shares of rare words, and each text's rare words with class and number, under a unique ``key``."""
    units, classes, k = model.units, model.classes, len(model.follows)
    follows, log_seen, ends = model.follows.ravel(), model.seen, model.ends
    base = model.base(units.counts) if model.tokens else np.zeros(len(units.words))
    base_end = float(model.base(ends)) if model.tokens else 0.0
    inner = pa.struct([("word", pa.int64()), ("class", pa.int16()), ("n", pa.int32())])
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64())]
    schema = pa.schema([*fields, ("score", pa.float64()), ("rare", pa.list_(inner))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.log10(units.counts) + log_seen[classes[: len(units.words)]]
        for rows, part in text_portions(batches):
            terms, size = find_terms(part, NOT_SPACE), len(part)
            hashes, found = units.of(terms)
            line, before, of_text = units.sequence(found, terms.row, size)
            steps = follows[classes[before].astype(np.int64) * k + classes[line]]
            frequent = found < len(units.words)
            at, row = found[frequent], terms.row[frequent]
            known = np.bincount(row, minlength=size) + (ends > 0)
            plain = np.bincount(row, weights=base[at], minlength=size) + base_end
            chance = np.bincount(of_text, weights=steps, minlength=size) + np.bincount(row, weights=own[at], minlength=size)

            table = pa.table({"row": terms.row[~frequent], "word": hashes[~frequent], "class": classes[found[~frequent]]})
            table = table.group_by(["row", "word", "class"], use_threads=False).aggregate([([], "count_all")])
            row = table["row"].to_numpy()
            order = np.argsort(row, kind="stable")
            columns = [table[c].to_numpy()[order] for c in ("word", "class", "count_all")]
            values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, inner)], fields=list(inner))
            offsets = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=size)))).astype(np.int32)
            sums = [np.bincount(terms.row, minlength=size) + 1, known, plain, chance]
            arrays = [rows.column("doc_id"), *(pa.array(a) for a in sums), pa.ListArray.from_arrays(pa.array(offsets), values)]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = rows.mapInArrow(
        run,
        "doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "rare array<struct<word: long, class: short, n: int>>",
    )
    return found.withColumn("key", F.monotonically_increasing_id())
