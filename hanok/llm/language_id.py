"""Language identification with unigram pieces summed over all segmentations.

The pieces are those of a fixed public vocabulary.  Each language has its own
probability for every piece.  The probability of a word is the sum over all
ways to cut it into pieces, computed with the forward algorithm, and a text is
scored by all its words.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hanok.llm.tables import stored
from hanok.llm.texts import portions

UNKNOWN = "und"

#: Words are scored in stretches of at most so many bytes, so that no probability underflows.
STRETCH = 40

#: Distinct words whose scores a task keeps; older ones are computed again when they return.
KNOWN_WORDS = 200_000

#: Only words up to this many characters are kept, which bounds the memory that they take.
KNOWN_CHARS = 40

#: Bytes of the texts that are worked on at a time.
PORTION = 1 << 20

#: Words whose prefixes are laid out together.
LATTICE_WORDS = 10_000

#: Odd multiplier of the substring hash, which is taken modulo 2 ** 64.
HASH_FACTOR = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file (one base64 piece and its rank per line), in rank order."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    return [base64.b64decode(piece) for piece, _ in sorted(ranked, key=lambda r: int(r[1]))]


def default_pieces() -> str:
    """The multilingual byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def stretches(word: str) -> list[bytes]:
    """A word as its vocabulary writes it (with a leading space), cut into stretches."""
    data = b" " + word.encode("utf-8", "replace")
    return [data[i : i + STRETCH] for i in range(0, len(data), STRETCH)]


def _letters(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row per string with its bytes raised by one and zeros after its end, and the strings' lengths."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    letters = np.zeros((len(strings), int(lengths.max(initial=1))), dtype=np.uint16)
    inside = np.arange(letters.shape[1]) < lengths[:, None]
    letters[inside] = np.frombuffer(b"".join(strings), dtype=np.uint8).astype(np.uint16) + 1
    return letters, lengths


def _prefix_hashes(letters: np.ndarray) -> np.ndarray:
    """64-bit hash of every prefix, from which the hash of any substring follows."""
    hashes = np.zeros((len(letters), letters.shape[1] + 1), dtype=np.uint64)
    for i in range(letters.shape[1]):
        hashes[:, i + 1] = hashes[:, i] * HASH_FACTOR + letters[:, i]
    return hashes


class PieceIndex:
    """Finds the vocabulary's pieces by their hash, for many substrings at once."""

    def __init__(self, pieces: Sequence[bytes]):
        usable = [i for i, piece in enumerate(pieces) if 0 < len(piece) <= STRETCH]
        letters, lengths = _letters([pieces[i] for i in usable])
        hashes = _prefix_hashes(letters)[np.arange(len(usable)), lengths]
        order = np.argsort(hashes)
        self.hashes, self.rows = hashes[order], np.array(usable, dtype=np.int64)[order]
        self.longest = int(lengths.max(initial=0))
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that belong to pieces, and the pieces' row numbers."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[place] == hashes[at]
        return at[same], self.rows[place[same]]


class Lattice:
    """All segmentations of a list of byte strings, with common prefixes laid out once.

    Nodes are prefixes, numbered by length; an edge adds one piece to a shorter prefix.
    """

    def __init__(self, strings: list[bytes], index: PieceIndex):
        distinct = sorted(set(strings))
        letters, lengths = _letters(distinct)
        differs = np.ones(letters.shape, dtype=bool)
        differs[1:] = np.logical_or.accumulate(letters[1:] != letters[:-1], axis=1)
        depth, row = np.nonzero((differs & (letters > 0)).T)
        node = np.zeros((len(distinct), letters.shape[1] + 1), dtype=np.int64)
        node[row, depth + 1] = np.arange(1, len(row) + 1)
        np.maximum.accumulate(node, axis=0, out=node)
        self.size = len(row) + 1
        ends = dict(zip(distinct, node[np.arange(len(distinct)), lengths].tolist()))
        self.ends = np.fromiter(map(ends.__getitem__, strings), np.int64, len(strings))

        hashes, nodes = _prefix_hashes(letters).ravel(), node.ravel()
        place = row * node.shape[1] + depth + 1
        first_at = np.searchsorted(depth, np.arange(letters.shape[1] + 1))
        to_node, from_node, piece_row, factor = [], [], [], HASH_FACTOR
        for length in range(1, min(index.longest, letters.shape[1]) + 1):
            end = place[first_at[length - 1] :]
            at, pieces = index.find(hashes[end] - hashes[end - length] * factor)
            to_node.append(at + first_at[length - 1])
            from_node.append(nodes[end[at] - length])
            piece_row.append(pieces)
            factor = factor * HASH_FACTOR
        to = np.concatenate(to_node)
        order = np.argsort(to, kind="stable")
        edge = np.searchsorted(to[order], np.arange(self.size))
        from_all, piece_all = np.concatenate(from_node)[order], np.concatenate(piece_row)[order]
        self.levels = []
        for low, high in zip(first_at[:-1], first_at[1:]):
            edges = slice(edge[low], edge[high])
            self.levels.append((slice(low + 1, high + 1), edge[low:high] - edge[low], from_all[edges], piece_all[edges]))

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Probability of every prefix in every language, summed over its segmentations."""
        total = np.zeros((self.size, probability.shape[1]))
        total[0] = 1.0
        for at, first, from_node, piece_row in self.levels:
            total[at] = np.add.reduceat(total[from_node] * probability[piece_row], first, axis=0)
        return total

    def expected_counts(self, probability: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is used, on average over segmentations, in ``weight`` copies of each string."""
        total = self.forward(probability)
        pull = np.zeros_like(total)
        np.add.at(pull, self.ends, weight / total[self.ends])
        used = np.zeros_like(probability)
        for at, first, from_node, piece_row in reversed(self.levels):
            edges = np.diff(np.append(first, len(from_node)))
            flow = np.repeat(pull[at], edges, axis=0) * probability[piece_row]
            np.add.at(used, piece_row, flow * total[from_node])
            np.add.at(pull, from_node, flow)
        return used


@dataclass
class LanguageModel:
    """Piece probabilities (pieces by languages) and the languages' shares."""

    pieces: list[bytes]
    languages: list[str]
    probability: np.ndarray
    share: np.ndarray


def fit(
    labelled: DataFrame,
    pieces: list[bytes],
    documents_per_language: int = 1000,
    rounds: int = 3,
    smoothing: float = 0.02,
) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang``.

    The pieces' counts come from about ``documents_per_language`` different texts
    of each language (all, if it has fewer), chosen by a hash; the languages'
    shares come from all rows.  Rows with a null text or language are ignored.  Each round of expectation
    maximisation is one Spark job over the sample's distinct words; the driver
    receives one number per piece and language.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    totals = rows.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("text").alias("texts"))
    totals = totals.orderBy("lang").collect()
    languages = [r["lang"] for r in totals]
    count = np.array([r["n"] for r in totals], dtype=float)
    uniform = np.full((len(pieces), len(languages)), 1.0 / len(pieces))
    model = LanguageModel(pieces, languages, uniform, count / max(count.sum(), 1.0))
    if not languages:
        return model
    taken = F.create_map(*(F.lit(v) for r in totals for v in (r["lang"], documents_per_language / max(r["texts"], 1))))
    sample = rows.where(_fraction("text") < taken[F.col("lang")]).distinct()
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word != ''")
    words = stored(words.groupBy("lang", "word").agg(F.count("*").alias("times")), "language-words")
    for _ in range(rounds):
        used = np.zeros_like(uniform)
        counts = words.mapInArrow(_expected(model), "piece int, language int, used double")
        for piece, language, times in counts.groupBy("piece", "language").agg(F.sum("used")).toPandas().to_numpy():
            used[int(piece), int(language)] = times
        used += smoothing * (used.sum(axis=1, keepdims=True) > 0) + smoothing * 0.1
        model.probability = used / used.sum(axis=0)
    return model


def _fraction(column: str) -> Column:
    """A number from 0 up to 1 that depends on nothing but the column's value."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / float(1 << 53)


def _expected(model: LanguageModel):
    schema = pa.schema([("piece", pa.int32()), ("language", pa.int32()), ("used", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PieceIndex(model.pieces)
        column = {name: i for i, name in enumerate(model.languages)}
        used = np.zeros_like(model.probability)
        for batch in batches:
            names, words, times = (c.to_pylist() for c in batch.columns)
            for start in range(0, len(words), LATTICE_WORDS):
                part = range(start, min(start + LATTICE_WORDS, len(words)))
                cut = [(s, column[names[i]], times[i]) for i in part for s in stretches(words[i])]
                lattice = Lattice([s for s, _, _ in cut], index)
                weight = np.zeros((len(cut), len(column)))
                weight[np.arange(len(cut)), [c for _, c, _ in cut]] = [t for _, _, t in cut]
                used += lattice.expected_counts(model.probability, weight)
        piece, language = np.nonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(piece, pa.int32()), pa.array(language, pa.int32()), pa.array(used[piece, language])], schema=schema
        )

    return run


class _WordScores(dict):
    """Row of the score matrix by word; unknown words are scored in groups."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.index = PieceIndex(model.pieces)
        self.scores = np.zeros((0, len(model.languages)))
        self.long: list[str] = []

    def learn(self, words: set[str]) -> None:
        for word in self.long:
            self.pop(word, None)
        self.long = [w for w in words if len(w) > KNOWN_CHARS]
        new = [w for w in words if w not in self]
        if len(self) + len(new) > KNOWN_WORDS:
            self.clear()
            new, self.scores = list(words), self.scores[:0]
        found = [self.scores]
        for start in range(0, len(new), LATTICE_WORDS):
            part = new[start : start + LATTICE_WORDS]
            cut = [stretches(w) for w in part]
            lattice = Lattice([s for parts in cut for s in parts], self.index)
            logs = np.log(lattice.forward(self.model.probability)[lattice.ends])
            firsts = np.cumsum([0, *map(len, cut[:-1])])
            row = sum(map(len, found))
            self.update(zip(part, range(row, row + len(part))))
            found.append(np.add.reduceat(logs, firsts, axis=0))
        self.scores = np.concatenate(found)


def predict(documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ()) -> DataFrame:
    """Most probable language of every whole text: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the language's probability among the learned ones.  A text
    that is null or has no letter gets ``und`` with score 0, and so does every
    text if no language was learned.  Each row gives one row, with the columns
    in ``keep`` carried along.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, prior = _WordScores(model), np.log(np.maximum(model.share, 1e-300))
        for batch in portions(batches, PORTION):
            names, scores = [], []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            words = [t.lower().split() if model.languages and any(map(str.isalpha, t)) else [] for t in texts]
            known.learn(set().union(*words))
            for own in words:
                if not own:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = known.scores[np.fromiter(map(known.__getitem__, own), np.int64, len(own))].sum(axis=0) + prior
                best = int(total.argmax())
                names.append(model.languages[best])
                scores.append(float(1.0 / np.exp(total - total[best]).sum()))
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(batch.column(c) for c in keep)], names=["doc_id", "lang_pred", "score", *keep]
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(c for c in keep if c != "text"))
    schema = StructType.fromDDL("doc_id long, lang_pred string, score double")
    return rows.mapInArrow(run, StructType(schema.fields + rows.select(*keep).schema.fields))
