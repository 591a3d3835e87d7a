"""Builders for the small document tables that the corpus tests use."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def prose():
    """Made-up sentences: ``prose(n, seed)`` gives n random words, few of them equal."""

    def make(n: int, seed: int = 0) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n))

    return make


@pytest.fixture
def documents(spark):
    def make(texts, extra: str = ""):
        rows = [(i, t, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, n_words string")

    return make
