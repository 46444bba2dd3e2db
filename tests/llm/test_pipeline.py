"""Stages of the corpus pipeline on odd rows; all texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ENGLISH = "the house stands near the river and the children play with their friends in the garden every day"
GERMAN = "das Haus steht nahe am Fluss und die Kinder spielen jeden Tag mit ihren Freunden in dem Garten"


def varied(text, seed):
    words = text.split()
    random.Random(seed).shuffle(words)
    return " ".join(words)


@pytest.fixture()
def docs(spark):
    """Documents with columns named like those that the stages make."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")

    def made(*rows):
        data = [(i, text, lang, source, len(text or ""), 1.5, i, "p", "r") for i, text, lang, source in rows]
        schema = "doc_id long, text string, lang string, source string, n_chars long, score double, n_lines long, place string, _rank string"
        return spark.createDataFrame(data, schema)

    return made


def content(df):
    assert df.columns[5:] == ["score", "n_lines", "place", "_rank"]
    assert df.where("score != 1.5 OR NOT n_lines <=> doc_id OR place != 'p' OR _rank != 'r'").isEmpty()
    return sorted((r["doc_id"] or 0, r["text"], r["lang"]) for r in df.collect())


def test_language_stage_corrects_clear_mistakes_and_drops_texts_without_letters(spark, docs):
    rows = [(i, varied(text, i), lang, "s") for i in range(1, 41) for text, lang in [(ENGLISH, "en") if i % 2 else (GERMAN, "de")]]
    odd = [(50, GERMAN, "en", "s"), (51, GERMAN, None, "s"), (52, "12 34 --", "en", "s"), (53, None, "en", "s"), (None, ENGLISH, None, None)]
    found = content(corpus_pipeline.with_known_language(spark, docs(*rows, *odd), ""))
    expected = [(i, t, lang) for i, t, lang, _ in rows] + [(50, GERMAN, "de"), (51, GERMAN, "de"), (0, ENGLISH, "en")]
    assert found == sorted(expected)


def test_line_stage_drops_emptied_documents(spark, docs):
    rows = [(1, f"{ENGLISH}\nown line of one", "en", "s"), (2, ENGLISH, "en", "s"), (3, f"other text\n{ENGLISH}!", "en", "s"), (None, ENGLISH, "en", "s"), (5, "", "en", "s")]
    found = corpus_pipeline.without_boilerplate(spark, docs(*rows), "")
    assert content(found) == [(0, ENGLISH, "en"), (1, rows[0][1], "en"), (3, "other text", "en"), (5, "", "en")]
    assert found.where(F.col("n_chars") != F.length("text")).isEmpty()


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs):
    rows = [(4, ENGLISH, "en", "s"), (2, ENGLISH.upper(), "en", "s"), (3, GERMAN, "de", "s"), (None, ENGLISH, "en", "s")]
    found = content(corpus_pipeline.one_of_each_group(spark, docs(*rows), ""))
    assert found == [(0, ENGLISH, "en"), (2, ENGLISH.upper(), "en"), (3, GERMAN, "de")]


def test_mixing_stage_repeats_small_sources(spark, docs):
    rows = [(i, varied(ENGLISH, i), "en", "large" if i < 40 else None) for i in range(1, 45)]
    found = content(corpus_pipeline.mixed_sources(spark, docs(*rows), ""))
    assert {i for i, _, _ in found} == set(range(1, 45))
    assert 48 <= len(found) <= 49 and max(found.count(r) for r in found) == 2


def test_encoding_stage_and_empty_tables(spark, docs):
    one = docs((1, ENGLISH, "en", "s"), (None, None, None, None))
    found = corpus_pipeline.token_ids(spark, one, "").collect()
    assert sorted((r["n_tokens"], len(r["ids"])) for r in found) == [(0, 0), (18, 72)]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, one.limit(0), "").count() == 0
