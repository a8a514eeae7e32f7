"""Small invented corpora for the tests; every text in them is made up."""

from __future__ import annotations

import random

import pytest

VOCABULARY = [f"w{k}" for k in range(400)]


def made_up_texts() -> list[str | None]:
    """Prose, copies with and without edits, shared passages, repeats, and odd rows."""
    chance = random.Random(5)
    prose = lambda n: " ".join(chance.choice(VOCABULARY) for _ in range(n))
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two three", "One  two\nthree", "é ü, ß. ÅB" * 3]
    base = prose(150).split()
    for edits in (0, 0, 1, 2, 3, 8, 30):
        copy = list(base)
        for at in chance.sample(range(len(copy)), edits):
            copy[at] = f"edit{at}"
        texts.append(" ".join(copy))
    passage = prose(90)
    texts += [f"{prose(30)}\n{passage}\n{prose(20)}" for _ in range(4)]
    texts += [f"{prose(25)} {passage[:420]}", passage[5:406], "ab" * 500, f"{prose(10)}\n" * 8]
    texts += [prose(chance.randrange(40, 120)) for _ in range(12)]
    texts.append(prose(30_000))
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return {3 * k: text for k, text in enumerate(made_up_texts())}


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(k, text, f"site{k % 4}", "x", k, "y") for k, text in texts.items()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, component string, id long, bucket string"
    ).repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
