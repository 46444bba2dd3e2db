import pytest


@pytest.fixture()
def documents(spark):
    """Rows of documents; ids and texts are made up for each test."""

    def made(*texts, **columns):
        rows = [(i + 1, text) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string")

    return made
