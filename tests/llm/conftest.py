import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Folder of the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """A function from rows of (doc_id, text[, lang, source]) to a table of documents."""

    def make(rows, extra=""):
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
        full = [(r[0], r[1], *(r[2:4] if len(r) > 2 else ("en", "web")), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, schema).coalesce(1)

    return make


@pytest.fixture
def folder(documents, tmp_path):
    """A function that stores documents the way jobs read them, and returns the folder."""

    def store(rows):
        documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)

    return store
