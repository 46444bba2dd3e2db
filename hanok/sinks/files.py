"""File and table sinks.

Every writer replaces earlier output at its target.  Partitioned writers can
replace only the partitions present in the new data (dynamic partition
overwrite), which is how a year's refresh leaves other years untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hanok.functions.columns import one_json_value
from hanok.functions import prediction_json
from hanok.operators.cleaning import select_transaction_columns
from hanok.schema import CLEAN_COLUMNS, CLEAN_RECORD


def parquet_overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), only_present_partitions: bool = False
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output.

    With ``only_present_partitions`` only the partitions that occur in ``df``
    are replaced; the others keep their files.  A partitioned write is first
    rebalanced on the partition columns, so adaptive execution packs each
    partition value into few files of the advisory size and splits a large
    one over several tasks, instead of every task writing a small file for
    every value it holds.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if only_present_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was stored there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def replace_partitions(df: DataFrame, path: str, partition_col: str, touched: DataFrame) -> None:
    """Replace the ``touched`` partitions of the table at ``path`` with the rows of ``df``.

    A dynamic overwrite leaves a partition alone when it has no new rows, so
    those that end up empty are overwritten with an empty file.  ``touched``
    lists partition values of one batch, few enough for one write each;
    ``df`` is read twice and should be stored or cheap.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    emptied = touched.select(partition_col).distinct().join(df.select(partition_col), partition_col, "left_anti")
    nothing = df.drop(partition_col).limit(0)
    for (value,) in emptied.where(F.col(partition_col).isNotNull()).collect():
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def store_clean_table(df: DataFrame, path: str, only_present_years: bool = False) -> None:
    """Store cleaned records partitioned by filing year (``RCPT_YR``).

    A reader filtering on the year then prunes whole partitions.  With
    ``only_present_years`` the years absent from ``df`` keep their stored rows.
    """
    parquet_overwrite(select_transaction_columns(df), path, ("RCPT_YR",), only_present_years)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored cleaned table back with its declared types and column order."""
    return spark.read.schema(CLEAN_RECORD).parquet(path).select(*CLEAN_COLUMNS)


def json_lines_overwrite(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one UTF-8 text line per row (JSON Lines), replacing earlier output."""
    lines.select(F.col(column).cast(T.StringType())).write.mode("overwrite").text(path)


def table_overwrite(df: DataFrame, table: str, path: str | None = None) -> None:
    """Replace one catalog table (only that table), optionally stored at ``path``."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def json_export(df: DataFrame, path: str) -> None:
    """Write predictions as UTF-8 JSON Lines: every key present, null for NULL, ISO dates."""
    json_lines_overwrite(df.select(prediction_json(df).alias("line")), path)


def variant_table_from_text(
    df: DataFrame, column: str, table: str, location: str | None = None
) -> DataFrame:
    """Replace ``table`` with one VARIANT column ``SRC`` holding each standard-JSON text of ``column``.

    Text that is not standard JSON (such as a bare NaN) is not loaded.
    Returns a one-row count of loaded and rejected texts.
    """
    parsed = df.select(F.when(one_json_value(column), F.try_parse_json(F.col(column))).alias("SRC"))
    table_overwrite(parsed.where(F.col("SRC").isNotNull()), table, location)
    return parsed.agg(
        F.count("SRC").alias("loaded"), F.sum(F.col("SRC").isNull().cast("long")).alias("rejected")
    )


def load_variant_table(spark: SparkSession, path: str, table: str, location: str | None = None) -> DataFrame:
    """Load JSON Lines files at ``path`` into the one-column VARIANT table ``table``, replacing it."""
    return variant_table_from_text(spark.read.text(path), "value", table, location)
