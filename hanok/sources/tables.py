"""Parquet readers for the landed tables.

Each reader selects only the columns its callers need, so the scan's
``ReadSchema`` stays narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hanok.sources.feed import conform_raw_schema


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table."""
    return parquet_scan(spark, table_path(data_dir, name))


def deal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed records: ``row_id`` and the 11 raw string fields.

    A record landed twice appears twice here; operators that count a record
    once say so and remove the copies themselves.  Fields that the landed
    table lacks are NULL.
    """
    return conform_raw_schema(read_table(spark, data_dir, "deal_records"))


def spread_records(records: DataFrame) -> DataFrame:
    """The same records, dealt out by ``row_id`` into tasks of even size.

    Landed records compress well: one stretch of a file may hold millions of
    them, and sorting or grouping these where they are read takes memory for
    all at once.  After this shuffle a task holds about as much as one shuffle
    partition of the session's advisory size, however large the table is.
    """
    return records.repartition("row_id")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``row_id``.

    Rows sharing a ``row_id`` are copies of one landed record, equal in every
    field, so ``distinct()`` keeps exactly one.  It plans as a hash
    aggregation with every column as key, where ``dropDuplicates(["row_id"])``
    would need a sort-based ``first()`` per column.  Copies meet in the
    shuffle by ``row_id``, so the aggregation needs no other.
    """
    return spread_records(records).distinct()


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Load stored Parquet output (such as a cleaned table) with its own schema.

    Partition columns are discovered from the folder layout, so a filter on
    the filing year reads only that year's partition.
    """
    return spark.read.parquet(path)
