import os

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts; two of its columns bear names that the operators use themselves."""

    def build(texts, sources=None, langs=None):
        rows = [(k, t, (langs or ["en"] * len(texts))[k], (sources or ["a"] * len(texts))[k], -1, "extra") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, key string")

    return build


@pytest.fixture(scope="session")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
