"""How the vocabularies of a language's sources differ.

Terms are counted per language and source.  Within a task, terms of up to
eight bytes become one 64-bit number and those of up to sixteen become two;
a radix sort brings equal terms together, so that their runs can be counted.
Longer terms are sorted as bytes, those of each length by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hanok.llm.tables import stored
from hanok.llm.terms import Terms, byte_set, find_terms, text_portions

#: Letters A-Z and a-z, and all characters beyond ASCII.
TERM_BYTES = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

#: Shares are whole numbers of billionths, so that sums are exact in any order.
WHOLE = 1_000_000_000

_FIRST_BYTES = np.array([0] + [(0xFFFFFFFFFFFFFFFF << (64 - 8 * n)) & 0xFFFFFFFFFFFFFFFF for n in range(1, 9)], dtype=np.uint64)


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as a big-endian number, padded with zeros."""
    at_every_byte = np.ndarray((len(data) - 7,), dtype=">u8", buffer=data, strides=(1,))
    return at_every_byte[starts].astype(np.uint64) & _FIRST_BYTES[np.clip(lengths, 0, 8)]


def radix_order(keys: Sequence[np.ndarray]) -> np.ndarray:
    """A stable order by several 64-bit keys, the first counting most: one pass for each 16-bit digit, last digit first."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, 64, 16):
            digit = (key >> np.uint64(shift)).astype(np.uint16)
            if digit.min(initial=0) != digit.max(initial=0):
                order = order[np.argsort(digit[order], kind="stable")]  # a radix sort for 16-bit numbers
    return order


def sorted_buckets(terms: Terms) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms' numbers in buckets, each sorted so that equal terms are adjacent and keep their order.

    With each comes a flag per place: whether a new term begins there.
    """
    data = np.concatenate((terms.data, np.zeros(16, dtype=np.uint8)))
    lengths = terms.ends - terms.starts
    for low, high in ((1, 8), (9, 16)):
        chosen = np.flatnonzero((lengths >= low) & (lengths <= high))
        keys = [_packed(data, terms.starts[chosen], lengths[chosen])]
        if high > 8:
            keys.append(_packed(data, terms.starts[chosen] + 8, lengths[chosen] - 8))
        order = radix_order(keys)
        yield chosen[order], _begins([key[order] for key in keys])
    longer = np.flatnonzero(lengths > 16)
    longer = longer[np.argsort(lengths[longer], kind="stable")]
    edges = np.flatnonzero(np.diff(lengths[longer], prepend=-1, append=-1))
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
        chosen = longer[first:last]
        length = int(lengths[chosen[0]])
        texts = np.lib.stride_tricks.sliding_window_view(data, length)[terms.starts[chosen]].view(f"S{length}")[:, 0]
        order = np.argsort(texts, kind="stable")
        yield chosen[order], _begins([texts[order]])


def _begins(keys: Sequence[np.ndarray]) -> np.ndarray:
    found = np.ones(len(keys[0]), dtype=bool)
    found[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return found


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the number of documents ``docs`` that hold it.

    Null texts, languages and sources count as empty.
    """
    schema = pa.schema(
        [("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in text_portions(batches):
            # Texts of one group stand together, so each term's run falls into one run per group.
            group = pa.StructArray.from_arrays([rows.column("lang"), rows.column("source")], ["lang", "source"])
            pairs = list(zip(*(column.to_pylist() for column in group.flatten())))
            by_group = sorted(range(len(part)), key=pairs.__getitem__)
            pairs = [pairs[i] for i in by_group]
            turns = np.array([a != b for a, b in zip(pairs, [None, *pairs])], dtype=bool)
            group_of = np.cumsum(turns)
            terms = find_terms([part[i] for i in by_group], TERM_BYTES)
            for order, begins in sorted_buckets(terms):
                if not len(order):
                    continue
                row = terms.row[order]
                begins[1:] |= group_of[row[1:]] != group_of[row[:-1]]
                new_text = begins.copy()
                new_text[1:] |= row[1:] != row[:-1]
                first = np.flatnonzero(begins)
                spans = zip(terms.starts[order[first]].tolist(), terms.ends[order[first]].tolist())
                whole = terms.data.tobytes()
                names = pa.array([whole[a:b] for a, b in spans], pa.binary()).cast(pa.string())
                where = pa.array(np.array(by_group)[row[first]])
                counts = np.diff(first, append=len(order)), np.add.reduceat(new_text.astype(np.int64), first)
                columns = [rows.column("lang").take(where), rows.column("source").take(where), names, *map(pa.array, counts)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    found = _grouped(documents).select("lang", "source", "text")
    found = found.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _grouped(documents: DataFrame) -> DataFrame:
    empty = F.lit("")
    names = [F.coalesce(F.col(c).cast("string"), empty).alias(c) for c in ("lang", "source")]
    return documents.select(*names, "text")


def _share(n: Column, total: Column) -> Column:
    """One more than the billionths that ``n + 2`` is of ``total``, rounded down; decimals hold any count."""
    return F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(WHOLE), total.cast("decimal(20,0)")) + 1


def pair_sums(shares: DataFrame) -> DataFrame:
    """Sums over terms of ``(p - q)^2 / (p + q)``, rounded down each, for every two places of the array ``shares``.

    All arrays of a ``lang`` have one length.  Returns ``lang``, ``a``, ``b``
    (places from 0, both orders) and ``value``.
    """
    schema = pa.schema([("lang", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("value", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(names.dictionary.to_pylist()):
                rows = np.flatnonzero(names.indices.to_numpy() == code)
                p = batch.column("shares").take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)
                p = np.ascontiguousarray(p.T)
                total = sums.setdefault(lang, np.zeros((len(p), len(p)), dtype=np.int64))
                for a in range(len(p) - 1):
                    total[a, a + 1 :] += ((p[a + 1 :] - p[a]) ** 2 // (p[a + 1 :] + p[a])).sum(axis=1)
        for lang, total in sums.items():
            a, b = np.nonzero(~np.eye(len(total), dtype=bool))
            value = (total + total.T)[a, b]
            columns = [pa.array([lang] * len(a)), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(value)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    found = shares.select("lang", "shares").mapInArrow(run, "lang string, a int, b int, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def divergence(documents: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the term shares of all sources of each language.

    A language keeps the terms found in at least ``min_docs`` of its documents.
    A term's share in a source is smoothed by two occurrences.  The result has
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: ``item`` is another source of the language and ``value``
      their distance, summed over all kept terms, 0 if none is kept;
    * part ``term``: ``item`` is one of the ``top`` terms that set the source
      off most from its whole language, among those more frequent in it.

    Ranks count from 1 for the greatest value, ties by the item's bytes.  Null
    texts, languages and sources count as empty.  A source on its own has no
    pairs; an empty table gives an empty result.
    """
    counts = stored(term_counts(documents), "source-audit")
    in_source = F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), in_source)
    kept = stored(kept.where(F.col("docs") >= min_docs).drop("docs"), "source-audit")

    sizes = kept.groupBy("lang").agg(F.count("*").alias("types"), F.sum("n").alias("tokens"))
    in_sources = kept.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("tokens"))
    groups = _grouped(documents).select("lang", "source").distinct()
    smoothed = F.coalesce("tokens", F.lit(0)) + 2 * F.coalesce("types", F.lit(0))
    groups = groups.join(sizes.select("lang", "types"), "lang", "left").join(in_sources, ["lang", "source"], "left")
    groups = stored(groups.select("lang", "source", smoothed.alias("total")), "source-audit")

    # A language's sources in a fixed order: the result has a row for every two of them, so one list is small beside it.
    listed = F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources")
    languages = groups.groupBy("lang").agg(listed)
    whole = sizes.select("lang", (F.col("tokens") + 2 * F.col("types")).alias("total"))
    shares = F.transform(
        "sources", lambda s: _share(F.coalesce(F.try_element_at("counts", s["source"]), F.lit(0)), s["total"])
    )
    shared = kept.join(languages, "lang").join(whole, "lang").select(
        "lang", "term", "sources", "counts", shares.alias("shares"), _share(F.col("n"), F.col("total")).alias("q")
    )

    places = languages.select("lang", F.posexplode("sources").alias("place", "s")).select("lang", "place", "s.source")
    a = places.select("lang", F.col("place").alias("a"), "source")
    b = places.select("lang", F.col("place").alias("b"), F.col("source").alias("item"))
    pairs = a.join(b, "lang").where("a != b").join(pair_sums(shared), ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    each = shared.select("lang", "term", "q", "counts", F.inline(F.arrays_zip("sources", "shares")))
    each = each.select("lang", F.col("sources.source").alias("source"), "term", "q", F.col("shares").alias("p"), "counts")
    each = each.where((F.col("p") > F.col("q")) & F.map_contains_key("counts", F.col("source")))
    gap = F.col("p") - F.col("q")
    value = F.call_function("div", gap * gap, F.col("p") + F.col("q"))
    terms = each.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = terms.withColumn("rank", place).where(F.col("rank") <= top)
    return pairs.withColumn("rank", place).union(ranked)
