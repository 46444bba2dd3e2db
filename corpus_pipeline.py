"""Preparation of a document collection for training, from raw texts to token ids.

Stages run in order.  Each is a function of ``(spark, docs, data_dir)``; its
result is written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hanok.llm import bpe, language_id, line_dedup, mixture, simhash
from hanok.llm.tables import stored
from hanok.sources.tables import read_table


#: From this probability on, the language found replaces the one that a document is labelled with.
CONFIDENT = 0.99


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but the ``used`` ones in one, so that no stage's own columns clash with them."""
    rest = [F.col(c) for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*rest, F.lit(0).alias("_")).alias("_rest"))


def _together(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    own = [c for c in rows.columns if c in docs.columns]
    return rows.select(*[changed.get(c, F.col(c if c in own and c != "_rest" else f"_rest.{c}")).alias(c) for c in docs.columns])


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told, labelled with it.

    A label stays unless the text clearly speaks for another language.  Texts
    without a letter go, and so do those without a label whose language is less likely than not.
    """
    model = language_id.fit(docs, language_id.read_pieces(language_id.default_pieces()))
    found = language_id.predict(_apart(docs, "doc_id", "text"), model, keep=["text", "_rest"])
    label, told = F.col("_rest.lang"), F.col("score") >= CONFIDENT
    found = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (label.isNotNull() | (F.col("score") >= 0.5)))
    found = found.select("doc_id", "text", "_rest", F.when(told, F.col("lang_pred")).otherwise(F.coalesce(label, "lang_pred")).alias("_lang"))
    return _together(found, docs, lang=F.col("_lang"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that nearly repeat earlier ones, and documents that consisted of such lines only."""
    lines = line_dedup.remove_repeated_lines(_apart(docs, "doc_id", "text"), keep=["_rest"])
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    return _together(lines.where(~emptied).drop("n_lines", "n_removed"), docs, n_chars=F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and all documents without an id."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Raise small sources by temperature, passing over none more than twice."""
    mixed = mixture.mix(_apart(docs, "doc_id", "text", "source"), max_repeats=2.0)
    return _together(mixed.drop("pass_no", "place"), docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode(docs, bpe.Vocabulary(bpe.default_vocabulary()))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", with_known_language),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", one_of_each_group),
    ("source mixing", mixed_sources),
    ("byte-pair encoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
