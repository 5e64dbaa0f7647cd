"""Fixtures of the tests of the text operators; the session comes from the folder above."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def words():
    """Made-up words, drawn from a seeded generator."""
    rng = random.Random(11)
    return lambda n: ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n)]
