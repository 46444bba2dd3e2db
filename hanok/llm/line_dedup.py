"""Removal of lines that nearly repeat earlier lines of a collection.

Two lines within ``k`` edits of each other share at least one of ``k + 1``
consecutive segments, shifted by a few characters at most.  Every distinct line
is filed under the hashes of its own segments and looks itself up under those
of its own and slightly smaller lengths; lines that meet are compared by their
edit distance.

How many edits are allowed follows from a line's length.  Lines too short for
any are compared as they are, together with the line beside them, because very
short sentences also repeat by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hanok.llm.tables import comparison_blocks, discard, each_block, join_spread, own_pairs, stored
from hanok.llm.words import BASES, mix, range_hashes

#: Lines of one index entry compared in a task at a time.
BLOCK_ROWS = 256

#: Characters of the lines whose pairs are compared by one set of array operations.
PAIR_CHARS = 2_000_000

EARLIER = pa.schema([("line", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()), ("other", pa.int64())])


def remove_repeated_lines(
    documents: DataFrame, max_edits: int = 2, chars_per_edit: int = 12, keep: Sequence[str] = ()
) -> DataFrame:
    """Remove each line that nearly repeats an earlier one.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same document.  Lines are compared without the spaces around them, and judged
    on the input, not on what is left.  Two lines are near if one becomes the
    other by at most one edit for each ``chars_per_edit`` characters of the
    shorter line, and by ``max_edits`` in all.  A line with fewer than
    ``chars_per_edit`` characters goes only if an equal one came earlier beside the
    same line (or a near copy of it) and the two lines together have that many.  Blank lines stay.

    Returns ``doc_id``, ``n_lines``, ``n_removed`` and ``text`` (the remaining
    lines; null stays null).  Each row gives one row, with the columns in ``keep``
    carried along.  ``doc_id`` is taken to identify a document: line numbers
    found for an id hold for all its rows.  Documents without an id keep all lines.
    """
    if not 0 <= max_edits <= 30 or chars_per_edit < 4:
        raise ValueError("max_edits must be from 0 to 30, and chars_per_edit 4 or more")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keep)
    lines = documents.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "content"))
    lines = lines.withColumn("content", F.trim("content")).where(F.length("content") >= chars_per_edit)
    lines = lines.withColumn("line", F.xxhash64("content"))

    found = lines.groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    found = stored(found, "lines")
    near = earlier_near_lines(lines, found, max_edits, chars_per_edit)
    kept = found.join(near, "line", "left").where("n > 1 OR other IS NOT NULL")
    near_first = F.when(F.col("other").isNotNull(), F.struct("doc_id", "at"))
    kept = kept.select("line", F.least("first", near_first).alias("kept"), F.coalesce("other", "line").alias("like"))
    kept = stored(kept, "lines")
    discard(found, near)

    removed = join_spread(lines.select("doc_id", "at", "line"), kept.drop("like"), ["line"], "doc_id")
    removed = removed.where(F.struct("doc_id", "at") != F.col("kept"))
    short = _short_repeats(documents, kept, chars_per_edit)
    removed = removed.select("doc_id", "at").union(short).groupBy("doc_id").agg(F.collect_set("at").alias("removed"))
    schema = StructType.fromDDL("doc_id long, n_lines long, n_removed long, text string")
    schema = StructType(schema.fields + documents.select(*keep).schema.fields)
    return documents.join(removed.hint("merge"), "doc_id", "left").mapInArrow(_without_lines(keep), schema)


def _short_repeats(documents: DataFrame, kept: DataFrame, min_chars: int) -> DataFrame:
    """Places ``doc_id``, ``at`` of lines under ``min_chars`` characters that repeat earlier ones beside the same line.

    ``kept`` tells for repeated longer lines which earlier line each is ``like``;
    that one stands for both where they are neighbours.
    """
    lines = F.transform(
        F.split("text", "\n"),
        lambda x, i: F.struct(
            i.alias("at"), F.xxhash64(F.trim(x)).alias("line"), F.length(F.trim(x)).alias("size"), x.rlike(r"\S").alias("filled")
        ),
    )
    filled = documents.where("doc_id IS NOT NULL").select("doc_id", F.filter(lines, lambda x: x.filled).alias("lines"))
    none = F.array(F.lit(None).cast(filled.schema["lines"].dataType.elementType))
    both = F.zip_with("lines", F.concat(none, "lines"), lambda x, before: F.struct(x.alias("own"), before.alias("before")))
    both = F.zip_with(
        both, F.slice("lines", F.lit(2), F.size("lines")), lambda x, after: F.struct(x.own.alias("own"), x.before.alias("before"), after.alias("after"))
    )
    short = filled.select("doc_id", F.explode(F.filter(both, lambda x: x.own.size < min_chars)).alias("x"))
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"x.{side}").alias("next")) for side in ("before", "after")))
    pairs = short.select("doc_id", "x.own.at", "x.own.line", "x.own.size", F.explode(sides).alias("x"))
    pairs = pairs.where(F.col("size") + F.col("x.next.size") >= min_chars)
    pairs = pairs.select("doc_id", "at", F.col("line").alias("own"), "x.side", F.col("x.next.line").alias("line"))

    pairs = join_spread(pairs, kept.select("line", "like"), ["line"], "doc_id", "left")
    pairs = stored(pairs.select("doc_id", "at", F.xxhash64("own", "side", F.coalesce("like", "line")).alias("pair")), "lines")
    place = F.struct("doc_id", "at")
    first = pairs.groupBy("pair").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return join_spread(pairs, first, ["pair"], "doc_id").where(place != F.col("first")).select("doc_id", "at")


def edits_allowed(length: np.ndarray, max_edits: int, chars_per_edit: int) -> np.ndarray:
    """How many edits may lie between a line of this length and a longer one."""
    return np.minimum(length // chars_per_edit, max_edits)


def segment_keys(texts: Sequence[str], max_edits: int, chars_per_edit: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes under which texts are found by texts of their own and of smaller lengths, and each one's text number.

    The segment at a given place may be shifted by as many characters as edits
    can fall before it, and as many as can fall after it; other shifts would
    leave another segment untouched.
    """
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    rows, starts, widths, places = [], [], [], []
    for edits in range(1, max_edits + 1):
        parts = edits + 1
        for shorter in range(parts):
            own = np.flatnonzero(edits_allowed(lengths - shorter, max_edits, chars_per_edit) == edits)
            length = lengths[own] - shorter
            size, longer = length // parts, length % parts
            for part in range(parts):
                first = begins[own] + size * part + np.maximum(0, longer - (parts - part))
                width = size + (longer >= parts - part)
                for shift in range(max(-part, shorter - edits + part), min(part, shorter + edits - part) + 1):
                    rows.append(own)
                    starts.append(first + shift)
                    widths.append(width)
                    places.append(length * parts + part)
    if not rows:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    row, start, width = (np.concatenate(x) for x in (rows, starts, widths))
    hashes = range_hashes(letters, start, start + width, BASES[0]) + mix(np.concatenate(places))
    return row, mix(hashes).view(np.int64)


def earlier_near_lines(lines: DataFrame, found: DataFrame, max_edits: int, chars_per_edit: int) -> DataFrame:
    """For each ``line`` with a near one that came before it: that ``other`` line and its place ``doc_id``, ``at``.

    If there are several, it is the earliest.

    ``found`` tells the ``first`` place of every line.
    """
    texts = stored(lines.select("line", "content").distinct(), "lines")

    def file_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, key = segment_keys(batch.column("content").to_pylist(), max_edits, chars_per_edit)
            yield pa.RecordBatch.from_arrays([batch.column("line").take(pa.array(row)), pa.array(key)], ["line", "key"])

    entries = texts.mapInArrow(file_lines, "line long, key long")
    entries = entries.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1").drop("n")
    entries = stored(entries.distinct(), "lines")
    wanted = entries.select("line").distinct().join(found.select("line", "first.*"), "line")
    details = stored(texts.join(wanted, "line"), "lines")
    discard(texts)
    blocks = comparison_blocks(entries, ["key"], "line", BLOCK_ROWS, details=details)

    def compare(block: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
        """Pairs of a block whose lengths allow a link, the earlier line second."""
        length = np.fromiter(map(len, block["content"]), np.int64, len(block["content"]))
        one, two = np.nonzero(np.triu(own_pairs(block)))
        limit = edits_allowed(np.minimum(length[one], length[two]), max_edits, chars_per_edit)
        close = np.abs(length[one] - length[two]) <= limit
        one, two, limit = one[close], two[close], limit[close]
        if not len(one):
            return None
        doc, at = block["doc_id"], block["at"]
        later = (doc[one] > doc[two]) | ((doc[one] == doc[two]) & (at[one] > at[two]))
        one, two = np.where(later, one, two), np.where(later, two, one)
        pairs = {"line": block["line"][one], "doc_id": doc[two], "at": at[two], "other": block["line"][two], "length": length[one], "limit": limit}
        return pairs | {"content": block["content"][one], "other_content": block["content"][two]}

    def verify(pairs: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Compare the pairs of many blocks at once, those of one limit and similar length together."""
        order, near, start = np.lexsort((pairs["length"], pairs["limit"])), [np.zeros(0, dtype=np.int64)], 0
        while start < len(order):
            part = order[start : start + max(1, PAIR_CHARS // int(pairs["length"][order[start]]))]
            same = (pairs["limit"][part] == pairs["limit"][part[0]]) & (pairs["length"][part] <= 2 * pairs["length"][part[0]])
            part = part[: len(part) if same.all() else int(same.argmin())]
            texts = np.concatenate((pairs["content"][part], pairs["other_content"][part]))
            place = np.arange(len(part))
            near.append(part[within_edits(texts, place, place + len(part), int(pairs["limit"][part[0]]))])
            start += len(part)
        found = np.concatenate(near)
        links = {c: pairs[c][found] for c in EARLIER.names}
        order = np.lexsort((links["at"], links["doc_id"], links["line"]))
        line = links["line"][order]
        first = order[np.concatenate(([True], line[1:] != line[:-1]))[: len(order)]]  # one link per line
        return {c: values[first] for c, values in links.items()}

    earlier = blocks.mapInArrow(each_block(["key"], compare, EARLIER, verify), "line long, doc_id long, at int, other long")
    earlier = earlier.groupBy("line").agg(F.min(F.struct("doc_id", "at", "other")).alias("first"))
    earlier = stored(earlier.select("line", "first.*"), "lines")
    discard(entries, details)
    return earlier


def within_edits(texts: np.ndarray, one: np.ndarray, two: np.ndarray, limit: int) -> np.ndarray:
    """Which pairs of texts lie within ``limit`` edits, computed for all pairs at once.

    The differences between neighbouring cells of the distance table are kept
    as bits of one 64-bit word per pair.  The word follows the diagonal and
    covers the ``2 * limit + 1`` cells from which a result within the limit can
    come.  Pairs leave as soon as they exceed the limit.
    """
    codes = [np.frombuffer(t.encode("utf-32-le"), dtype=np.uint32) for t in texts]
    lengths = np.array([len(c) for c in codes])
    table = np.zeros((len(codes), int(lengths.max()) + 3 * limit + 2), dtype=np.uint32)
    for row, code in zip(table, codes):
        row[limit : limit + len(code)] = code + np.uint32(1)
    one, two = np.where(lengths[one] <= lengths[two], one, two), np.where(lengths[one] <= lengths[two], two, one)
    result = np.zeros(len(one), dtype=bool)
    live = np.flatnonzero((lengths[two] - lengths[one] <= limit) & (lengths[one] >= limit))
    u = np.uint64
    rising = np.full(len(live), ((1 << 64) - 1) ^ ((1 << (63 - limit)) - 1), dtype=np.uint64)
    falling = np.zeros(len(live), dtype=np.uint64)
    distance = np.full(len(live), limit)
    step = 0
    while len(live):
        short, long = one[live], two[live]
        m, n = lengths[short], lengths[long]
        letter = table[long, step + limit]
        equal = np.zeros(len(live), dtype=np.uint64)
        for bit in range(2 * limit + 1):
            equal |= (table[short, step + bit] == letter).astype(np.uint64) << u(63 - 2 * limit + bit)
        diagonal = (((equal & rising) + rising) ^ rising) | equal | falling
        right_up = falling | ~(diagonal | rising)
        right_down = diagonal & rising
        past = step - (m - limit)
        last_row = np.clip(62 - past, 0, 63).astype(np.uint64)
        along = ((right_up >> last_row) & u(1)).astype(int) - ((right_down >> last_row) & u(1)).astype(int)
        distance = distance + np.where(past < 0, 1 - (diagonal >> u(63)).astype(int), along)
        rising = right_down | ~((diagonal >> u(1)) | right_up)
        falling = (diagonal >> u(1)) & right_up
        step += 1
        done = step == n
        result[live[done]] = distance[done] <= limit
        going = ~done & (distance <= 2 * limit + n - m)
        live, rising, falling, distance = live[going], rising[going], falling[going], distance[going]
    return result


def _without_lines(keep: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, texts = [], [], []
            for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
                lines = [] if text is None else text.split("\n")
                drop = set(removed or ())
                counts.append(len(lines))
                gone.append(len(drop))
                texts.append("\n".join(line for i, line in enumerate(lines) if i not in drop) if drop else text)
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, *(batch.column(c) for c in keep)], names=["doc_id", "n_lines", "n_removed", "text", *keep])

    return run
