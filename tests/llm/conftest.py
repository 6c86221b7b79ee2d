"""Fixtures for tokenizers and edge-case documents whose extra columns clash with operator ones."""

import os

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyloom.llm import queries
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents

CONFLICTING_COLUMN_NAMES = (
    "row record lot label identity rank bytes _index score kept toxic shard a.b".split()
)


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="session")
def tokenizer(spark):
    return queries.load_tokenizer(spark)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return documents(spark, EDGE_CASE_DOCUMENTS).withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMN_NAMES}
    )
