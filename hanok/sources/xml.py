"""XML feed pages: one ``<row>`` element per record, one child element per field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hanok.schema import RAW_FIELDS, XML_PAGE

# Keep element text exactly (spaces included); an empty element reads as ''.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "treatEmptyValuesAsNulls": "false"}


def xml_feed_scan(pages: DataFrame) -> DataFrame:
    """One row per ``<row>`` element: page, requested year, index, feed position and 11 text fields.

    Entities are decoded, a missing element gives NULL and an empty one ''.
    Elements other than ``<row>`` (the total count, the result code) give no rows.
    """
    parsed = pages.select(
        "page_id", "year", "start_index", F.from_xml("body", XML_PAGE, XML_OPTIONS)["row"].alias("_rows")
    )
    exploded = parsed.select("page_id", "year", "start_index", F.posexplode("_rows").alias("pos", "_rec"))
    return exploded.select(
        "page_id",
        "year",
        F.col("pos").cast("int").alias("pos"),
        (F.col("start_index") + F.col("pos")).cast("long").alias("position"),
        *[F.col(f"_rec.{f}").alias(f) for f in RAW_FIELDS],
    )
