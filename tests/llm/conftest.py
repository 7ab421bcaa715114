"""Helpers for corpus tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Make a documents table from texts, or from (doc_id, text) pairs."""

    def make(texts, lang="en", source="web"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in rows], SCHEMA)

    return make


#: Made up for the tests: texts that are odd in every way that tables may be.
ODD_TEXTS = [
    None, "", " \t\n", "word", "four words only here", "word", "\n\nline\n\n",
    "x" * 60_000, "ab " * 30_000, "é日本 😀 Ünï", "\x00\x1c "]


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)
