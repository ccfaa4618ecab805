"""Fixtures for the corpus operators; Python workers import the library from this repository."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_library(spark):
    known = spark.sparkContext.environment.get("PYTHONPATH")
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, known]))


#: Invented texts: nulls, empty and white-space texts, repeats, one long word, one long text, control characters.
ODD_TEXTS = [
    None, "", " \n\t ", "word", "one two three", "one two three", "The Cat sat on the mat, and the dog sat on the cat.\n" * 6,
    "The cat sat on the mat, and the dog sat on the cat.\n" * 6, "x" * 3000, "été à la plage – 日本語 \x1c tab\x85 end", "a b " * 4000,
    "12 34 ### !!!", "Ein ganz anderer Satz über das Wetter im Norden und im Süden des Landes.",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a repeated row, a null id, and extra columns named like results."""
    rows = [(i, t, None if i % 3 else "en", "s", 1.0) for i, t in enumerate(ODD_TEXTS)]
    rows += [(4, "one two three", "en", "s", 1.0), (None, "no id here but some words", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
