"""Near-duplicate vectors by random-hyperplane hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hanok.llm.components import connected_components
from hanok.llm.tables import comparison_blocks, each_block, local_roots, own_pairs, stored
from hanok.llm.vectors import finite, matrix, packed

#: Vectors that share a bucket on average, and vectors of a bucket compared in a task at a time.
BUCKET_ROWS = 256
BLOCK_ROWS = 1024

FOUND = pa.schema([("vec_id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.93, missed: float = 0.001, seed: int = 1) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``min_cosine``, and group what is linked.

    Vectors are hashed by the sides of random planes on which they lie, in
    several tables.  Vectors that share a bucket are compared by their exact
    cosine in double precision, so no pair below the limit is linked; a pair at
    the limit shares no bucket with probability ``missed``.  The number of
    planes grows with the logarithm of the number of vectors with one label, and
    the number of tables keeps that probability.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable)
    and ``kept`` (whether that is the vector itself).  Rows without a label or an id,
    and vectors that are null, zero or hold null or non-finite components, link
    with nothing; those without an id are kept.  Shorter vectors are compared as if zeros followed.  Equal vectors are
    compared once, however many there are.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    usable = finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    groups = vectors.where(usable).groupBy("label", "embedding")
    distinct = stored(groups.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    per_label = distinct.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width"))
    number, width = per_label.agg(F.max("n"), F.max("width")).first()

    planes = max(4, math.ceil(math.log2(max(number or 0, 1) / BUCKET_ROWS)))
    alike = (1 - math.acos(min_cosine) / math.pi) ** planes
    tables = math.ceil(math.log(missed) / math.log(1 - alike))
    normals = np.random.default_rng(seed).standard_normal((width or 1, tables * planes))

    def codes(rows: np.ndarray) -> np.ndarray:
        """A vector's bucket in every table."""
        sides = (rows @ normals >= 0).reshape(len(rows), tables, planes)
        return (sides << np.arange(planes)).sum(axis=2).astype(np.int64)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                found = codes(matrix(part.column("embedding"), width))
                each = pa.array(np.repeat(np.arange(len(found)), tables))
                columns = [part.column(c).take(each) for c in ("vec_id", "label")]
                columns += [pa.array(np.tile(np.arange(tables, dtype=np.int32), len(found))), pa.array(found.ravel())]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "entry", "bucket"])

    def packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("vec_id"), batch.column("copies"), packed(matrix(batch.column("embedding"), width))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "copies", "vector"])

    rows = distinct.select(F.col("first").alias("vec_id"), F.xxhash64("label").alias("label"), "copies", "embedding")
    entries = rows.mapInArrow(hashed, "vec_id long, label long, entry int, bucket long")
    details = rows.mapInArrow(packed_rows, "vec_id long, copies long, vector binary")
    keys = ["label", "entry", "bucket"]

    def compare(block: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
        rows = np.ascontiguousarray(block["vector"]).view(np.float64)
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        norms = np.sqrt((rows * rows).sum(axis=1))
        linked = (rows @ rows.T >= min_cosine * np.outer(norms, norms)) & own_pairs(block)
        linked &= linked.T
        if not linked.any():
            return None
        # A pair counts in the first table in which it shares a bucket.
        new, own = linked.copy(), codes(np.ascontiguousarray(block["vector"]).view(np.float64))
        for entry in range(block["entry"][0]):
            new &= own[:, entry, None] != own[None, :, entry]
        found = linked.any(axis=1)
        counts = new @ block["copies"]
        return {"vec_id": block["vec_id"][found], "links": counts[found], "root": local_roots(block["vec_id"], linked)[found]}

    blocks = comparison_blocks(entries, keys, "vec_id", BLOCK_ROWS, details=details)
    found = stored(blocks.mapInArrow(each_block(keys, compare, FOUND), "vec_id long, links long, root long"), "vectors")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(found, "vec_id", "root").withColumnRenamed("node", "vec_id")
    labelled = distinct.withColumnRenamed("first", "vec_id").join(links, "vec_id", "left").join(components, "vec_id", "left")
    labelled = labelled.select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    everything = vectors.join(stored(labelled, "vectors"), ["label", "embedding"], "left")
    everything = everything.withColumns({c: F.when(F.col("vec_id").isNotNull(), F.col(c)) for c in ("n_links", "component_id")})
    component = F.coalesce("component_id", "vec_id")
    return everything.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
