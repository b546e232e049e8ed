"""Small tables that the tests build themselves."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0; other ids may be given. A column with a clashing name comes along."""
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in zip(ids, texts)], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated and very long texts."""
    return [None, "", " \n\t ", "one", "One", "one", "a b  c d e f", "a b c d\te f", "word " * 60_000, "é漢😀 " * 50]
