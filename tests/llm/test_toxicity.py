"""Words and insults in these texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from nestmart.llm.jobs import document_toxicity
from nestmart.llm.toxicity import fit_toxicity, sample_labelled_texts, score_toxicity

INSULTS = ["grobnik", "schmuffel", "drekwad", "plonkhead"]


def prose(chance: random.Random, length: int, insults: int = 0) -> str:
    words = ["".join(chance.choices(["ba", "ke", "lo", "mi", "tun", "ser", "and"], k=chance.randrange(1, 4))) for _ in range(length)]
    for _ in range(insults):
        words[chance.randrange(length)] = chance.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    chance = random.Random(1)
    texts = [(prose(chance, chance.randrange(60, 300), 6 * (k % 5 == 0)), k % 5 == 0) for k in range(400)]
    return fit_toxicity(*map(list, zip(*texts, strict=True)))


def test_unseen_texts_are_told_apart_whatever_their_length(spark, model):
    chance = random.Random(2)
    rows = [(k, prose(chance, chance.randrange(60, 300), 6 * (k % 2)), k % 2) for k in range(200)]
    # A long text whose insults all stand at its end.
    rows += [(200, prose(chance, 30_000) + " " + " ".join(INSULTS * 60), 1), (201, prose(chance, 30_000), 0)]
    rows += [(202, None, 0), (203, "", 0), (204, " \n", 0), (None, INSULTS[0], 0)] + [(205, "same", 0)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(3)
    found = score_toxicity(table, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    predicted = {r.doc_id: r.predicted for r in found}
    right = [predicted[k] == bad for k, _, bad in rows if k is not None]
    assert sum(right) / len(right) > 0.95 and all(predicted[k] == (k == 200) for k in range(200, 206))
    assert score_toxicity(table.limit(0), model).count() == 0


def test_without_texts_of_both_kinds_every_score_is_alike(spark):
    table = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for texts, toxic in (([], []), (["a b c"], [False]), (["a b c"], [True])):
        scores = {r.score for r in score_toxicity(table, fit_toxicity(texts, toxic)).collect()}
        assert len(scores) == 1 and (scores.pop() > 0.5) == any(toxic)
    assert fit_toxicity(["nice words here", "bad words"], [False, True])


def test_the_sample_is_bounded_and_has_each_text_once(spark):
    documents = spark.createDataFrame([(k, f"text {k % 60}", 1) for k in range(300)] + [(400, None, 1)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(k, int(k % 60 < 20)) for k in range(300)] + [(400, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    texts, toxic = sample_labelled_texts(documents, labels, limit=1000)
    assert sorted(texts) == sorted(f"text {k}" for k in range(60))
    assert all(bad == (int(text.split()[1]) < 20) for text, bad in zip(texts, toxic, strict=True))
    texts, toxic = sample_labelled_texts(documents, labels, limit=10)
    assert sum(toxic) <= 5 and len(texts) <= 15
    assert sample_labelled_texts(documents.limit(0), labels) == ([], [])


def test_held_out_documents_rank_by_label(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("score", "toxic").collect()
    toxic, ordinary = ([r.score for r in found if r.toxic == kind] for kind in (1, 0))
    above = sum((a > b) + (a == b) / 2 for a in toxic for b in ordinary)
    assert above / (len(toxic) * len(ordinary)) > 0.9
    assert sum(score >= 0.5 for score in ordinary) < 0.05 * len(ordinary)
