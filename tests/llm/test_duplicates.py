from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import count

from nestmart.llm.components import connected_components
from nestmart.llm.near_duplicates import near_duplicates
from nestmart.llm.repeated_passages import remove_repeated_passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_components_of_a_path_a_star_and_a_cycle(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 21)} | {k: 100 for k in range(101, 140)} | {201: 200, 202: 200}


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = {k: shingle_set(text) for k, text in texts.items()}
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(documents, threshold_percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(sets[k]), component[k], component[k] == k) for k in sets
    }


def test_near_duplicates_of_many_edited_copies(spark):
    """More copies than are compared whole: each differs from the first by one word of 200."""
    words = [f"v{k}" for k in range(200)]
    rows = [(k, " ".join([*words[:k], f"edit{k}", *words[k + 1 :]]) if k else " ".join(words)) for k in range(60)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and [r.doc_id for r in found if r.kept] == [0]


def test_near_duplicates_of_versions_that_share_a_passage_with_other_texts(spark):
    """Each version edits the one before; the passage alone makes no text similar to another."""
    rows = []
    for seed in (24, 63, 118, 154):
        chance, fresh = random.Random(seed), count()
        words = lambda n: [f"f{seed}x{next(fresh)}" for _ in range(n)]
        passage = words(100)
        texts = [words(30) + passage for _ in range(20)]
        body = words(60)
        for _ in range(8):
            texts.append(body + passage)
            body = list(body)
            for at in chance.sample(range(60), 3):
                body[at] = words(1)[0]
        chance.shuffle(texts)
        rows += [(1000 * seed + k, " ".join(text)) for k, text in enumerate(texts)]
    sets = {k: shingle_set(text) for k, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = {k: k for k in sets}
    for _ in range(8):
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == component


def test_near_duplicates_without_ids_and_with_repeated_rows(spark, no_documents):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (None, "alone here"), (2, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [
        (-1, -1, True), (-1, 1, True), (1, 1, True), (1, 1, True), (2, 2, True),
    ]
    assert near_duplicates(no_documents).count() == 0


def test_repeated_passages_equal_a_count_of_all_strings(documents, texts, no_documents):
    contents = {k: (text or "").encode() for k, text in texts.items()}
    counts = Counter(c[k : k + 400] for c in contents.values() for k in range(len(c) - 399))
    expected = {}
    for key, content in contents.items():
        gone = bytearray(len(content))
        for k in range(len(content) - 399):
            if counts[content[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(content, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[key] = (len(content), len(content) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept)
    found = remove_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in found} == expected
    assert sum(r.n_removed > 0 for r in found) > 5
    assert remove_repeated_passages(no_documents).count() == 0
