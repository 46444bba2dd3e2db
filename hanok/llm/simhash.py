"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hanok.llm.components import connected_components
from hanok.llm.tables import comparison_blocks, each_block, hex64, join_spread, local_roots, own_pairs, stored

#: Shingles whose bits are counted at a time.
_SLICE = 1 << 16

#: Rows of one posting list compared in a task at a time.
BLOCK_ROWS = 1024

LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text: bit k is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[shingle_words - 1 :] or ends[-1:])
    hashes = np.fromiter((digest(joined[s:e], seed) for s, e in spans), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _SLICE):
        part = hashes[i : i + _SLICE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int.from_bytes(set_bits.tobytes(), "little", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of every document's whole text.

    A null text counts as empty; a text without words has fingerprint zero; one
    with fewer words than a shingle is a single shingle.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], schema=schema)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints at most ``max_bits`` bits apart.

    The inverted index lists fingerprints by the values of their bytes at fixed
    positions.  Two fingerprints within ``max_bits`` bits share at least
    ``8 - max_bits`` positional bytes.  The eight positions are dealt into
    ``max_bits + 2`` groups; a pair has at least two groups without a differing
    byte, so it meets in a list keyed by two whole groups, and such lists stay
    short.  Within a list the shared positional bytes of each pair are tallied,
    pairs below the guaranteed minimum are dropped, and the rest are verified
    by their differing bits.  A long list is compared in blocks, and each block
    returns one link per fingerprint instead of all its pairs.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be from 0 to 6")
    groups = [list(range(8))[i :: max_bits + 2] for i in range(max_bits + 2)]
    keys = []
    for number, chosen in enumerate(itertools.combinations(groups, 2)):
        mask = sum(0xFF << (8 * position) for group in chosen for position in group)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(number).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("shared")))
    lists = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")

    def compare(block: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
        prints = np.ascontiguousarray(block["fingerprint"])
        by_position = prints.view(np.uint8).reshape(-1, 8)
        tally = np.zeros((len(prints), len(prints)), dtype=np.uint8)
        for position in range(8):
            tally += by_position[:, position, None] == by_position[None, :, position]
        one, two = np.nonzero((tally >= 8 - max_bits) & own_pairs(block))
        near = np.bitwise_count(prints[one].view(np.uint64) ^ prints[two].view(np.uint64)) <= max_bits
        linked = np.zeros(tally.shape, dtype=bool)
        linked[one[near], two[near]] = True
        roots = local_roots(prints, linked)
        moved = roots != prints
        return {"a": prints[moved], "b": roots[moved]} if moved.any() else None

    keys = ["part", "shared"]
    blocks = comparison_blocks(lists, keys, "fingerprint", BLOCK_ROWS)
    return blocks.mapInArrow(each_block(keys, compare, LINKS), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` of the group.  Every row of ``documents`` gives one row,
    repeated ids included.  Equal fingerprints are compared once, however many
    documents share them.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    labelled = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
    labelled = labelled.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    labelled = stored(labelled, "fingerprints")
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = join_spread(labelled, smallest, ["component"], "fingerprint").select("fingerprint", "component_id")
    found = join_spread(prints, by_print, ["fingerprint"], "doc_id")
    return found.select("doc_id", hex64("fingerprint").alias("fingerprint"), "component_id")
