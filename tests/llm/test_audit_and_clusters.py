from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import permutations

import pytest

from nestmart.llm.clustering import Orchard, cluster_vectors
from nestmart.llm.filter_audit import audit_filters, judge_documents


def removed_by_order(failing: dict[int, set[str]], order: str) -> list[set[int]]:
    """The documents that each step of an order removes."""
    left, steps = set(failing), []
    for letter in order:
        steps.append({k for k in left if letter in failing[k]})
        left -= steps[-1]
    return steps


def test_audit_equals_running_every_order(spark):
    """Texts and labels are made up to fail many combinations of filters."""
    chance = random.Random(3)
    words = lambda n, kinds: " ".join(f"w{chance.randrange(kinds)}" for _ in range(n))
    texts = [None, "", " \n", "ÄÖÜ", "A", "a # b", words(49, 9999), words(50, 99999), words(60, 5), words(80, 10) + " | THE END"]
    texts += [words(70, 99999) + " X" * k + "$" * (k % 2) for k in range(20)] + [words(20, 15).upper() for _ in range(3)]
    texts += chance.choices(texts, k=25)
    sources = [chance.choice(["a", "b", None, ""]) for _ in texts]
    rows = [(7 * k, text, source, "x", 1) for k, (text, source) in enumerate(zip(texts, sources, strict=True))]
    marks = [(7 * k, chance.randrange(2), chance.randrange(2)) for k in range(0, len(texts), 2)] + [(0, None, None), (3, 1, 1)]
    failing, seen = {}, set()
    for k, text, *_ in rows:
        text = text or ""
        found = re.findall("[^\x20\x09-\x0d]+", text)
        failing[k] = {
            letter
            for letter, fails in {
                "A": len(found) < 50,
                "B": 100 * len(set(found)) < 65 * len(found),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search("[#$%&*|]", text)),
                "E": text in seen,
            }.items()
            if fails
        }
        seen.add(text)
    expected = {}
    for part in ("a", "b", ""):
        inside = {k: failing[k] for k, _, source, *_ in rows if (source or "") == part}
        steps = {"".join(order): removed_by_order(inside, order) for order in permutations("ABCDE")}
        share = {letter: sum(len(gone[order.index(letter)]) for order, gone in steps.items()) for letter in "ABCDE"}
        for order, gone in steps.items():
            for step, (letter, removed) in enumerate(zip(order, gone, strict=True), 1):
                fails = {k for k, letters in inside.items() if letter in letters}
                expected[part, order, step] = (
                    len(inside) - sum(map(len, gone[:step])),
                    len(removed),
                    len(fails - removed),
                    sum(letters == {letter} for letters in inside.values()),
                    sum(k in removed for k, good, _ in marks if good),
                    sum(k in removed for k, _, toxic in marks if toxic),
                    share[letter],
                )
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, digest string, good int").repartition(4)
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = audit_filters(judge_documents(documents, labels)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected)
    assert audit_filters(judge_documents(documents.limit(0), labels)).count() == 0
    # Rows repeated whole are judged alike, and rows without an id repeat nothing.
    twice = spark.createDataFrame([(1, "x", "a")] * 2 + [(2, "x", "a")] + [(None, "x", "a")] * 2, "doc_id long, text string, source string")
    assert sorted(r.failures >> 4 for r in judge_documents(twice, labels.limit(0)).collect()) == [0, 0, 0, 0, 1]


def clusters_by_comparing_all(points: dict[int, list[int]], count: int, rounds: int, seed: int):
    """(cluster, distance) of each point and the centroids, comparing each point with every centroid."""
    first = sorted(points, key=lambda k: hashlib.sha256(f"{seed}:{k}".encode()).hexdigest())[:count]
    centroids = [points[k] for k in first]
    for last in [False] * rounds + [True]:
        near = {
            k: min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), n) for n, c in enumerate(centroids)) for k, p in points.items()
        }
        if last:
            return {k: (n, d) for k, (d, n) in near.items()}, centroids
        for n in range(len(centroids)):
            inside = [points[k] for k in points if near[k][1] == n]
            if inside:
                centroids[n] = [sum(column) // len(inside) for column in zip(*inside, strict=True)]


@pytest.mark.parametrize("count", [1, 5, 60])
def test_clusters_equal_comparing_all_centroids(spark, count):
    """Vectors on a coarse grid, so that many are equally near to several centroids."""
    chance = random.Random(count)
    vectors = {k: [chance.randrange(-2, 3) / 4 + (k % 3) for _ in range(4)] for k in range(300)}
    vectors |= {k: vectors[k - 300] for k in range(300, 350)}
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 1.0, 1.0]), (904, [1.0, math.nan, 1.0, 1.0]), (905, [math.inf] * 4)]
    table = spark.createDataFrame(
        [(k, v, 7, "x") for k, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, cluster int, id string"
    ).repartition(3)
    found = cluster_vectors(table, clusters=count, rounds=3, dimensions=4, seed=3, scale=4).collect()
    near, centroids = clusters_by_comparing_all({k: [math.floor(4 * x) for x in v] for k, v in vectors.items()}, count, 3, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == near and len(found) == len(near)
    for row in found:
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()
        assert row.cluster_inertia == sum(d for n, d in near.values() if n == row.cluster)
        assert row.inertia == sum(d for _, d in near.values())


def test_clusters_of_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = cluster_vectors(table, clusters=8, rounds=2, dimensions=2)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_vectors(table.limit(0), clusters=8, rounds=2, dimensions=2).count() == 0


def test_search_stops_early():
    """Two far groups of centroids: a vector is never compared with those of the other group."""
    import numpy as np

    orchard = Orchard([[0, 0], [0, 9], [9, 0], [10_000, 0], [10_000, 9], [10_009, 0]])
    asked = []
    measure = orchard._distances
    orchard._distances = lambda points, centroids: asked.extend(centroids) or measure(points, centroids)
    assert orchard.nearest(np.array([[1, 8], [0, 1]]))[0].tolist() == [1, 0]
    assert max(asked) < 3
