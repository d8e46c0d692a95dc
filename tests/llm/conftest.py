import os

import pytest
from pyspark.sql import Row

from kurate.llm.bpe import vocabulary_path


@pytest.fixture(scope="session")
def documents(spark):
    """Rows made up for the tests: nulls, an empty and a long text, repeated rows,
    equal ids and a column that clashes with the operators' own."""

    def build(texts, first_id=0):
        rows = [Row(doc_id=first_id + i, text=t, lang="en", source=f"s{i % 3}" if i % 7 else None, score="kept") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")

    return build


@pytest.fixture(scope="session")
def empty_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, score string")


@pytest.fixture(scope="session")
def byte_vocabulary():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_vocabulary():
    return vocabulary_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")
