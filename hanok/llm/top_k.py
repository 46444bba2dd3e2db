"""Exact search for the highest inner products, pruned by Voronoi cells.

With one more component that gives all candidates the same length, the highest
inner product is the smallest distance, so bounds from the triangle inequality
hold.  Queries are grouped by their nearest pivot.  From each group's radius
and the candidates nearest to each pivot follows a distance within which every
query of the group has enough results.  Only candidates that can lie so near are
sent to the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hanok.llm.tables import each_block, stored
from hanok.llm.vectors import finite, matrix, packed
from hanok.llm.words import mix

#: Queries and candidates that are compared in a task at a time.
QUERY_ROWS = 1024
CANDIDATE_ROWS = 16_384

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int | None = None) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product.

    Components are turned into ``floor(scale * x)`` first, and products are
    exact integers.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``, and queries with fewer than ``k``
    candidates return all.  Vectors that are null or hold null or non-finite
    components take no part, nor do rows without a ``vec_id``; shorter vectors count
    as if zeros followed.  Of rows that share an id, the one with the greatest
    vector takes part.

    There is a pivot for every ``QUERY_ROWS`` queries, and 256 at most, unless
    ``pivots`` tells their number.  So even where the bounds exclude nothing, candidates
    are copied no more often than there are blocks of queries to compare them with.
    """
    rows = vectors.where(finite("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    rows = rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"), F.bool_or("is_query").alias("is_query"))
    rows = stored(rows, "top-k")
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    totals = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("embedding")), F.max(length))
    number, asked, width, longest = totals.first()
    width, pivots = width or 0, pivots or min(256, max(1, asked // QUERY_ROWS))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("embedding").toArrow()["embedding"]
    centres = _lifted(matrix(chosen.combine_chunks(), width), longest or 0.0) if number else np.zeros((1, width + 1))

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Nearest pivot and distance of every row as a candidate, and of queries also as a query."""
        for batch in batches:
            own = matrix(batch.column("embedding"), width)
            query = np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False))
            for role, part in ((0, np.pad(own[query], ((0, 0), (0, 1)))), (1, _lifted(own, longest))):
                ids = batch.column("vec_id").take(pa.array(query)) if role == 0 else batch.column("vec_id")
                away = _distances(part, centres)
                cell = away.argmin(axis=1)
                columns = [ids, pa.array(np.full(len(part), role, np.int32)), pa.array(cell.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(away[np.arange(len(part)), cell]), packed(part)],
                    names=["vec_id", "chunk", "cell", "away", "vector"],
                )

    fields = "vec_id long, chunk int, cell int, away double, vector binary"
    placed = stored(rows.mapInArrow(located, fields), "top-k")
    radius, queries = np.zeros(len(centres)), np.zeros(len(centres), dtype=np.int64)
    for cell, most, count in placed.where("chunk = 0").groupBy("cell").agg(F.max("away"), F.count("*")).collect():
        radius[cell], queries[cell] = most, count
    nearest = F.row_number().over(Window.partitionBy("cell").orderBy("away"))
    inner = placed.where("chunk = 1").select("cell", "away", nearest.alias("n")).where(F.col("n") <= k + 1).collect()
    reach = _reach(centres, radius, [(r["cell"], r["away"]) for r in inner], k + 1)

    parts = np.maximum(1, -(-queries // QUERY_ROWS))
    chunks = max(1, -(-number // CANDIDATE_ROWS))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send queries to every chunk of candidates, and candidates to the cells whose reach they are in."""
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(start, QUERY_ROWS)
                role, ids = part.column("chunk").to_numpy(), part.column("vec_id").to_numpy()
                own = np.frombuffer(b"".join(part.column("vector").to_pylist())).reshape(len(role), -1)
                near = (_distances(own, centres) <= reach) & (queries > 0) & (role == 1)[:, None]
                near[role == 0, part.column("cell").to_numpy()[role == 0]] = True
                row, cell = np.nonzero(near)
                copies = np.where(role[row] == 0, chunks, parts[cell])
                row, cell = np.repeat(row, copies), np.repeat(cell, copies)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                query_part = np.where(role[row] == 0, mix(ids[row]).astype(np.int64) % parts[cell], nth)
                chunk = np.where(role[row] == 0, nth, mix(ids[row]).astype(np.int64) % chunks)
                columns = [part.column(c).take(pa.array(row)) for c in ("vec_id", "chunk", "vector")]
                columns += [pa.array(x.astype(np.int32)) for x in (cell, query_part, chunk)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "chunk", "vector", "cell", "block_a", "block_b"])

    def compare(block: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
        order = np.argsort(block["vec_id"], kind="stable")
        role, ids = block["chunk"][order], block["vec_id"][order]
        own = np.ascontiguousarray(block["vector"][order]).view(np.float64)[:, :-1]
        query, other = own[role == 0], own[role == 1]
        if not len(query) or not len(other):
            return None
        if np.abs(query).max() * np.abs(other).max() * max(width, 1) >= 2.0**53:
            query, other = query.astype(np.int64), other.astype(np.int64)
        scores = (query @ other.T).astype(np.int64)
        names, found = ids[role == 1], []
        for query_id, score in zip(ids[role == 0], scores):
            near = np.flatnonzero(names != query_id)
            if len(near) > k:
                near = near[score[near] >= np.partition(score[near], len(near) - k)[len(near) - k]]
                near = near[np.argsort(-score[near], kind="stable")[:k]]
            found.append((np.full(len(near), query_id), names[near], score[near]))
        return dict(zip(FOUND.names, map(np.concatenate, zip(*found))))

    fields = "vec_id long, chunk int, vector binary, cell int, block_a int, block_b int"
    by = ["cell", "block_a", "block_b"]
    blocks = placed.mapInArrow(sent, fields).repartition(*by).sortWithinPartitions(*by)
    found = blocks.mapInArrow(each_block(["cell"], compare, FOUND), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """Add a component that gives every row the squared length ``longest``."""
    rest = np.sqrt(np.maximum(0.0, longest - (rows * rows).sum(axis=1)))
    return np.column_stack((rows, rest))


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((rows - centre) ** 2).sum(axis=1) for centre in centres], axis=1))


def _reach(centres: np.ndarray, radius: np.ndarray, inner: list[tuple[int, float]], enough: int) -> np.ndarray:
    """Per query cell, the distance from its pivot beyond which no candidate is needed.

    A query lies within the cell's radius of the pivot, so each candidate is at
    most radius + distance between pivots + its own distance away.  The
    ``enough``-th smallest of these bounds holds for all queries of the cell.
    """
    if len(inner) < enough:
        return np.full(len(centres), np.inf)
    cell, away = np.array([c for c, _ in inner]), np.array([a for _, a in inner])
    bound = radius[:, None] + _distances(centres, centres)[:, cell] + away
    within = np.sort(bound, axis=1)[:, enough - 1]
    return (radius + within) * (1 + 1e-9) + 1e-6
