"""Small documents with the odd rows that corpora hold: null, empty, repeated and long texts, and clashing columns."""

from __future__ import annotations

import random

import pytest

WORDS = ["river", "Stone", "lamp", "über", "of", "the", "quiet", "engine", "7", "garden,", "漢字", "mill."]
SCHEMA = "doc_id long, text string, score string, id long, n long"


@pytest.fixture(scope="session")
def texts():
    """Texts by id; copies, near copies and a shared passage are made up for the tests."""
    rng = random.Random(5)
    plain = [" ".join(rng.choices(WORDS, k=rng.randint(30, 90))) for _ in range(12)]
    shared = " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(70))
    near = " ".join(f"n{k}" for k in range(150))
    return dict(enumerate([*plain, None, "", "one", "two words", plain[0], plain[0].upper(), "a " + shared + " tail one",
                           "other start " + shared, near, near.replace("n70 ", "changed "), "x" * 3000, "  two  spaces \n\n", "é" * 40]))


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "s", 1, 2) for k, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
