"""Small documents and vectors with odd rows for the corpus operators."""

from __future__ import annotations

import pytest

LONG = " ".join(f"word{i}" for i in range(20_000))
BASE = " ".join(f"river{i} stone{i % 7}" for i in range(40))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, blank, very long, repeated and nearly repeated texts, clashing columns."""
    texts = [None, "", " \t\n", "one", "One", LONG, LONG + " end", BASE, BASE, BASE + " tail", "a b c d", "x\n" * 50,
             "'s ΑΣ <|endoftext|> é 12", "\x00\x1f . ! ?"]
    rows = [(i, t, "en" if i % 2 else None, i, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, position int, key string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id < 0")
