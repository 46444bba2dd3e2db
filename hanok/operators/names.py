"""Building names: where texts mention them, and which of them are spellings of one name."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hanok.functions import parse_contract_date
from hanok.sources.tables import distinct_records


def find_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Which ``name`` occurs in which ``text``, both distinct: exact substrings, case and Unicode form included.

    A name is filed under its beginning, cut to a power of two characters and
    so more than half of it.  Texts are cut into pieces of the lengths under
    which names are filed, and pieces and beginnings are joined by hash.  A
    text therefore meets only names that share over half of their characters
    with it; what is left is compared in full.  Empty names are not found.
    """
    size = F.pow(F.lit(2.0), F.floor(F.log2(F.length("name")))).cast("int")
    filed = names.where("name != ''").withColumn("size", size)
    filed = filed.select("name", "size", F.xxhash64(F.substring("name", F.lit(1), F.col("size"))).alias("piece"))
    sizes = [F.lit(row["size"]) for row in filed.select("size").distinct().collect()]  # 31 at most

    numbered = texts.select("text", F.md5("text").alias("text_id"))
    sized = numbered.withColumn("size", F.explode(F.array(*sizes).cast("array<int>")))
    starts = F.sequence(F.lit(1), F.length("text") - F.col("size") + 1)
    cut = F.transform(starts, lambda i: F.xxhash64(F.substring("text", i, F.col("size"))))
    pieces = sized.where(F.length("text") >= F.col("size")).select("text_id", "size", F.explode(F.array_distinct(cut)).alias("piece"))
    met = pieces.join(filed, ["size", "piece"]).select("text_id", "name")
    return met.join(numbered, "text_id").where(F.contains("text", "name")).select("text", "name")


def longest_names(found: DataFrame) -> DataFrame:
    """Drop a ``name`` found in a ``text`` if it is part of a longer name found there.

    The names of one text are gathered in one row; a text can't hold more of them than it has substrings.
    """
    per_text = found.groupBy("text").agg(F.collect_set("name").alias("names"))
    whole = F.filter(
        "names", lambda n: ~F.exists("names", lambda other: (other != n) & F.contains(other, n))
    )
    return per_text.select("text", F.explode(whole).alias("name"))


def building_sales(clean: DataFrame) -> DataFrame:
    """Per building name of cleaned records: deals, lowest and highest price, and the last sale."""
    return clean.groupBy("BLDG_NM").agg(
        F.count("*").alias("deals"),
        F.min("THING_AMT").alias("min_price"),
        F.max("THING_AMT").alias("max_price"),
        F.max("CTRT_DAY").alias("last_day"),
        F.max_by("THING_AMT", "CTRT_DAY").alias("last_price"),
    )


def question_building_sales(questions: DataFrame, sales: DataFrame) -> DataFrame:
    """The buildings that each question names, with their sales: one row per question and building name.

    Names are looked for without the spaces around them; all names that are
    equal but for these spaces are returned.  A question asked many times is searched once.
    """
    named = sales.withColumn("name", F.trim("BLDG_NM"))
    asked = questions.select(F.col("question").alias("text")).distinct()
    found = longest_names(find_names(asked, named.select("name").distinct()))
    answers = found.join(named, "name").drop("name")
    return questions.select("question_id", F.col("question").alias("text")).join(answers, "text").drop("text")


def composed(names: DataFrame) -> DataFrame:
    """Distinct ``BLDG_NM`` with ``name``, its composed Unicode form without the spaces around it.

    Spark has no function for this, so each distinct name passes through Python once, in Arrow batches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [unicodedata.normalize("NFC", n).strip(" ") for n in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["BLDG_NM", "name"])

    distinct = names.where("BLDG_NM IS NOT NULL").select("BLDG_NM").distinct()
    return distinct.mapInArrow(run, "BLDG_NM string, name string").where("name != ''")


def building_name_variants(records: DataFrame) -> DataFrame:
    """Names that the records spell in two or more ways: ``spellings``, ``records`` and ``split_days``.

    ``split_days`` counts the contract days that occur under two or more of the
    spellings: sales of one day that the dedup can't tell to be the same.
    Records are counted per spelling and day first, so a name that holds a
    large share of them doesn't gather in one task.
    """
    dated = distinct_records(records.select("row_id", "BLDG_NM", parse_contract_date("CTRT_DAY").alias("day")))
    per_day = dated.where("BLDG_NM IS NOT NULL").groupBy("BLDG_NM", "day").agg(F.count("*").alias("n"))
    spelled = composed(records)
    several = spelled.groupBy("name").agg(F.count("*").alias("spellings")).where("spellings > 1")
    days = per_day.join(spelled.join(several, "name"), "BLDG_NM").groupBy("name", "spellings", "day")
    days = days.agg(F.count("*").alias("on_day"), F.sum("n").alias("n"))
    split = F.count_if(F.col("day").isNotNull() & (F.col("on_day") > 1)).alias("split_days")
    return days.groupBy("name", "spellings").agg(F.sum("n").alias("records"), split).select(
        "name", "spellings", "records", "split_days"
    )
