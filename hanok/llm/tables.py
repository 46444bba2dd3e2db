"""Intermediate tables and joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hanok.sinks.storage import run_dir

#: Settings of the queries whose results are stored: shuffle files are released when a
#: query ends, and Python workers receive few long texts at a time.
WHILE_STORING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

#: Tasks over which the rows of one key are spread in a salted join.
SALTS = 16


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and gives the planner the
    table's true size.  The shuffle files of the finished query are released
    at once, so a job of many steps needs the disk of its largest step only.
    """
    spark = df.sparkSession
    path, before = run_dir(spark, name), spark.conf.getAll
    for key, value in WHILE_STORING.items():
        spark.conf.set(key, value)
    try:
        df.select("*").write.parquet(path)
    finally:
        for key in WHILE_STORING:
            spark.conf.set(key, before[key]) if key in before else spark.conf.unset(key)
    table = spark.read.schema(df.schema).parquet(path)
    _paths[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this session and that no later result reads."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_paths.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def join_spread(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], spread: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table of at most one row per key, spreading each key over several tasks.

    ``spread`` names a column of ``rows`` that differs among the rows of a key.
    The other side is repeated once per salt, which multiplies a table of
    aggregates, never the rows themselves.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(repeated, [*keys, "_salt"], how).drop("_salt")


def repeated_keys(rows: DataFrame, keys: Sequence[str], at_least: int = 2) -> DataFrame:
    """The keys that occur ``at_least`` times, with their number of rows ``n_rows``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") >= at_least)


def comparison_blocks(
    rows: DataFrame, keys: Sequence[str], item: str, size: int, details: DataFrame | None = None
) -> DataFrame:
    """Arrange rows so that all pairs of a key can be compared, no task holding over about ``2 * size`` rows of a key.

    Keys of a single row are left out.  The rows of a larger key are divided by
    a hash of ``item`` into chunks of about ``size`` rows, and every two chunks
    meet in a block of their own.  Adds ``chunk`` (the row's own chunk),
    ``block_a`` and ``block_b``; each block's rows are adjacent in one partition.
    ``details`` holds one row per ``item`` with wide columns to compare; they
    join the rows last, so they are moved only to where they are compared.
    """
    counts = repeated_keys(rows, keys).select(*keys, F.ceil(F.col("n_rows") / size).cast("int").alias("_chunks"))
    chunk = F.pmod(F.xxhash64(F.lit("chunk"), item), F.col("_chunks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("_chunks") - 1),
        lambda other: F.struct(F.least(other, "chunk").alias("a"), F.greatest(other, "chunk").alias("b")),
    )
    blocks = (
        join_spread(rows, counts, keys, item)
        .withColumn("chunk", chunk)
        .withColumn("_pair", F.explode(pairs))
        .withColumns({"block_a": F.col("_pair.a"), "block_b": F.col("_pair.b")})
        .drop("_pair", "_chunks")
    )
    if details is not None:
        blocks = blocks.join(details, item)
    by = [*keys, "block_a", "block_b"]
    return blocks.repartition(*by).sortWithinPartitions(*by)


Arrays = dict[str, np.ndarray]


def each_block(
    keys: Sequence[str],
    compare: Callable[[Arrays], Arrays | None],
    schema: pa.Schema,
    verify: Callable[[Arrays], Arrays] = lambda found: found,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that calls ``compare`` once per block of adjacent rows.

    ``verify`` turns what the blocks of a batch gave into the result, all at once.

    Blocks are cut out of the arriving batches, so only one block and one batch
    are in memory.  Binary columns of equal width arrive as rows of bytes.
    """
    by = [*keys, "block_a", "block_b"]

    def columns(table: pa.Table) -> Arrays:
        found = {}
        for name in table.column_names:
            column = table.column(name)
            if pa.types.is_binary(column.type):
                joined = b"".join(column.to_pylist())
                found[name] = np.frombuffer(joined, dtype=np.uint8).reshape(len(column), -1)
            else:
                found[name] = column.to_numpy()
        return found

    def results(table: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        arrays, made = columns(table), []
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            out = compare({name: values[start:end] for name, values in arrays.items()})
            if out is not None:
                made.append(out)
        if made:
            found = verify({name: np.concatenate([m[name] for m in made]) for name in made[0]})
            yield pa.RecordBatch.from_arrays([pa.array(found[f.name], type=f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            changed = np.zeros(table.num_rows - 1, dtype=bool)
            for name in by:
                values = table.column(name).to_numpy()
                changed |= values[1:] != values[:-1]
            edges = np.concatenate(([0], np.flatnonzero(changed) + 1))
            if len(edges) > 1:
                yield from results(table.slice(0, edges[-1]), edges)
            held = table.slice(edges[-1])
        if held is not None:
            yield from results(held, np.array([0, held.num_rows]))

    return run


def own_pairs(block: Arrays) -> np.ndarray:
    """Which pairs of a block's rows are this block's to compare, as a square matrix.

    A block of one chunk compares each of its pairs; a block of two chunks
    compares only pairs across them, because each chunk also has its own block.
    """
    chunk = block["chunk"]
    if block["block_a"][0] == block["block_b"][0]:
        return ~np.eye(len(chunk), dtype=bool)
    return chunk[:, None] != chunk[None, :]


def local_roots(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each row of a block, the smallest id that it reaches through ``linked`` pairs."""
    order = np.argsort(ids, kind="stable")
    graph = linked[np.ix_(order, order)]
    label, none = np.arange(len(ids)), len(ids)
    while True:
        lowest = np.minimum(label, np.where(graph, label[None, :], none).min(axis=1, initial=none))
        lowest = lowest[lowest]
        if np.array_equal(lowest, label):
            break
        label = lowest
    roots = np.empty_like(ids)
    roots[order] = ids[order][label]
    return roots


def hex64(value: Column | str) -> Column:
    """A 64-bit integer as 16 lower-case hex digits of its unsigned value."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
