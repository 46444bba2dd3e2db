"""Jobs over the landed ``documents``, ``embeddings`` and ``pages`` tables.

Each job takes a session and the data folder, runs one operator of this package
over the whole table and returns a result that is small enough to compare or
store: ids, counts and digests in place of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hanok.llm import (
    class_model,
    embedding_dedup,
    language_id,
    line_dedup,
    mixture,
    resampling,
    simhash,
    source_audit,
    substring_dedup,
    top_k,
    warc,
)
from hanok.sinks.storage import run_dir
from hanok.sources.tables import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    A document whose ``crc32(doc_id)`` leaves the remainder 2 when divided by 4
    is held out: its label is not used for learning, so accuracy can be measured on it.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(documents.where(~held_out), language_id.read_pieces(language_id.default_pieces()))
    found = language_id.predict(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, and how many of them nearly repeat earlier lines."""
    found = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, and how many of them belong to 20-word sequences seen earlier."""
    found = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mixture takes, in which pass over their source, none passed over more than four times."""
    found = mixture.mix(read_table(spark, data_dir, "documents"), max_repeats=4.0)
    return found.select("doc_id", "source", "pass_no", "place")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding among those with its label."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"), min_cosine=0.93)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k.top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what each record holds."""
    path = run_dir(spark, "archives")
    warc.archive(read_table(spark, data_dir, "pages"), path)
    records = warc.read_warc(spark, path).where(F.col("record_type").isin("response", "revisit"))
    number = r"^urn:page:(-?\d+)$"
    whole = F.when(F.col("record_type") == "response", F.sha2("payload", 256))
    return records.select(
        F.regexp_extract("record_id", number, 1).cast("long").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.coalesce(whole, F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", number, 1).cast("long").alias("refers_to"),
    )


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards those that resemble the benchmark's texts."""
    documents, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(documents, benchmark, percent=25)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class model of nine tenths of them.

    A document whose ``crc32(doc_id)`` leaves no remainder when divided by 10 is
    held out: the model does not learn from it.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def held_out() -> Column:
        return F.crc32(F.col("doc_id").cast("string")) % 10 == 0

    model = class_model.fit(documents.where(~held_out()))
    return class_model.score(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabularies of a language's sources are apart, and which terms set each source off."""
    return source_audit.divergence(read_table(spark, data_dir, "documents"), min_docs=10, top=10)
