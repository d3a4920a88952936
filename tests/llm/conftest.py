"""Documents made up for the text operators' tests, odd rows included."""

from __future__ import annotations

import random

import pytest

# Extra columns carry names that operators use for their own results.
SCHEMA = "id string, doc_id long, text string, kept boolean, root int, n_words string"


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choice("abcdefgéñ") for _ in range(rng.randint(1, 7))) for _ in range(words)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Copies, near copies, repeated passages, very long and very short texts."""
    rng = random.Random(5)
    found: list[str | None] = [None, "", " \t\n", "one", "one two", "One TWO", "The the " * 300]
    passage = " ".join(prose(rng, 40))
    for _ in range(25):
        base = prose(rng, rng.randint(30, 120))
        found.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "word", "é"])
            found.append(" ".join(copy))
        if rng.random() < 0.5:
            found.append(" ".join(base[:20]) + "\n" + passage + "\n" + " ".join(prose(rng, 30)))
    found.append(" ".join(prose(rng, 20_000)))
    return dict(enumerate(found))


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(str(i), i, text, True, 1, "x") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
