"""Small tables of documents shared by the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents from (id, text) pairs."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "made-up", None) for i, t in rows], DOCUMENT)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Ties, repeated rows and ids, NULLs in every column, empty, blank and very long texts."""
    long_text = "the quick brown fox jumps over the lazy dog and " * 4000
    return [(1, "one two three four"), (2, "one  two\tthree four"), (2, "one  two\tthree four"), (2, "something else"),
            (None, "one two three four"), (None, None), (3, None), (4, ""), (5, " \n "), (6, long_text),
            (7, long_text + "tail"), (8, "…é中𐍈\x00"), (9, "!!!")]
