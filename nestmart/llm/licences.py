"""Licence notices in documents.

A paragraph is a line of a document.  A logistic regression over the presence of word n-grams
tells licence families from each other, from licences of no known family and from other text.
It is fitted on notices made of the ways to grant a licence and the names of licences, on
sentences from their texts, and on a bounded sample of paragraphs of the corpus.  The
probability from which on a prediction counts is set on notices and paragraphs that were held
out.  A prediction stands only if the paragraph also has the words of a name or most of a
sentence of that family.  L1 regularisation leaves few n-grams, so scoring is an expression
over each paragraph without joins or shuffles.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmart.llm.lines import lines_of

#: What each family is called: names, short forms and SPDX identifiers.
NAMES = {
    "MIT": ["the MIT License", "the MIT licence", "MIT", "an MIT-style license", "the Expat license"],
    "Apache": [
        "the Apache License, Version 2.0", "the Apache 2.0 license", "Apache-2.0", "Apache License 2.0", "the Apache Software License",
    ],
    "BSD": [
        "the BSD license", "the 3-clause BSD License", "the 2-clause BSD license", "BSD-3-Clause", "BSD-2-Clause",
        "the New BSD License", "the Simplified BSD License",
    ],
    "GPL": [
        "the GNU General Public License, version 3", "the GNU General Public License v2 or later", "the GNU GPL", "the GPL",
        "the GPLv3", "the GPLv2", "GPL-3.0-or-later", "GPL-2.0-only", "GPL version 2",
    ],
    "LGPL": ["the GNU Lesser General Public License", "the LGPL", "LGPL-2.1-or-later", "the LGPLv3", "the GNU LGPL, version 3"],
    "AGPL": ["the GNU Affero General Public License", "the AGPL", "AGPL-3.0-only", "the AGPLv3", "the GNU AGPL version 3"],
    "MPL": ["the Mozilla Public License, v. 2.0", "the Mozilla Public License", "MPL-2.0", "the MPL 2.0"],
    "ISC": ["the ISC License", "the ISC licence", "ISC"],
    "CC BY": [
        "a Creative Commons Attribution 4.0 International License", "the Creative Commons Attribution License", "CC BY 4.0",
        "CC-BY-4.0", "CC BY 3.0", "CC BY",
    ],
    "CC BY-SA": [
        "a Creative Commons Attribution-ShareAlike 4.0 International License", "the Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0", "CC-BY-SA-3.0", "CC BY-SA",
    ],
    "CC BY-NC": [
        "a Creative Commons Attribution-NonCommercial 4.0 License", "the Creative Commons Attribution-NonCommercial License",
        "CC BY-NC 4.0", "CC-BY-NC-4.0", "CC BY-NC",
    ],
    "CC BY-ND": ["a Creative Commons Attribution-NoDerivatives 4.0 License", "CC BY-ND 4.0", "CC-BY-ND-4.0", "CC BY-ND"],
    "CC0": ["CC0 1.0 Universal", "CC0", "CC0-1.0", "the Creative Commons CC0 dedication", "the Creative Commons Zero license"],
    # Licences of no family above; made-up names stand for those that are listed nowhere.
    "other": [
        "the Eclipse Public License", "EPL-2.0", "the Artistic License 2.0", "the zlib license", "the Open Font License",
        "the Python Software Foundation License", "the European Union Public Licence", "the Open Database License",
        "the Quorvex Public License", "the Tamarin Software License 1.0", "the Blenkin Open License, version 3", "the Vostra Source License",
        "a custom license", "the Zandt Community License 2.0", "the Microsoft Public License", "a proprietary license",
    ],
}
#: Ways to grant a licence.
GRANTS = [
    "Licensed under {}.", "Released under {}", "This project is licensed under {}", "Distributed under the terms of {}.",
    "SPDX-License-Identifier: {}", "Available under {}", "This work is licensed under {}.", "License: {}",
    "The source code is published under {}", "You may use it under {}", "It is free software, covered by {}.",
    "All content is made available under {} unless noted otherwise", "dual-licensed, also under {}", "Code and data are under {}",
    "The module is {} licensed.", "{} licensed",
]
#: Sentences that only the text of a licence or its usual notice has.
SENTENCES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache": ["you may not use this file except in compliance with the License"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "You should have received a copy of the GNU General Public License along with this program",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "All rights reserved": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved."],
}
#: Text that speaks of such things without granting a licence.
ORDINARY = [
    "The driver showed a license to the officer and was free to go", "She renewed her fishing licence under the new law",
    "A license plate was found at the scene", "Researchers at MIT released a study under embargo", "The bar lost its liquor license",
    "He was licensed to practise medicine in two states", "The Apache helicopter was released from service", "Copyright law protects authors",
    "The public has a right to know the terms of the deal", "Tickets are available under the usual terms", "The city granted a building permit",
    "All rooms are reserved for members", "The software was distributed to all schools", "Creative people have much in common",
    "You need a license to drive this car", "The general public is welcome", "The licence fee pays for public television",
    "All seats were reserved and rights of way marked", "All workers have equal rights",
]
#: Documents whose paragraphs stand for text without a licence, half of them to set the threshold.
SAMPLE_DOCUMENTS = 200
SAMPLE_PARAGRAPHS = 2000
#: Characters from the start of each sampled document that are read, so that the sample stays small.
SAMPLE_CHARS = 20_000
#: Part of a name's or sentence's telling words that a paragraph must share with it.
MIN_SHARED = 0.7
#: Part of the predictions on held-out text that must be right.
MIN_PRECISION = 0.99
#: Words of names that tell no family from another.
_FILLING = {"a", "an", "the", "or", "later", "only", "version", "v", "international", "0", "1", "2", "3", "4"}
#: Names that are words of other languages or short for other things, and the words of which one
#: must stand beside them.
_AMBIGUOUS = {"mit", "isc"}
_GRANTING = ["license", "licence", "licensed", "licenses", "spdx"]

_BETWEEN_WORDS = "[^a-z0-9]+"


def _normal(text: str) -> str:
    """The words in lower case with a space before and after each."""
    return re.sub(_BETWEEN_WORDS, " ", f" {text.lower()} ")


def _ngrams(text: str) -> set[str]:
    words = _normal(text).split()
    return {f" {w} " for w in words} | {f" {a} {b} " for a, b in zip(words, words[1:], strict=False)}


@dataclass
class LicenceModel:
    """Weights of n-grams for each family, the intercepts, and the probability that counts.

    Paragraphs without any of the ``cues``, which are words, cannot reach that probability.
    """

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    threshold: float
    cues: list[str]


def _cues(weights: np.ndarray, intercepts: np.ndarray, threshold: float) -> np.ndarray:
    """Features of which a paragraph has one at least if any family reaches the threshold.

    For each family, all its other positive weights together are too little.
    """
    needed = np.log(threshold / (1 - threshold)) - intercepts
    cues: set[int] = set()
    for family, least in enumerate(needed):
        order = np.argsort(weights[:, family])
        reach = np.cumsum(np.maximum(weights[order, family], 0))
        cues |= set(order[reach >= least].tolist())
    return np.array(sorted(cues), dtype=np.int64)


def _probabilities(scores: np.ndarray) -> np.ndarray:
    """Softmax with a last class, no licence, whose score is 0."""
    scores = np.hstack([scores, np.zeros((len(scores), 1))])
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _notices(grants: list[str]) -> list[tuple[str, str]]:
    """(family, notice) for every way to grant and every name, and the sentences."""
    named = [(family, grant.format(name)) for family, names in NAMES.items() for name in names for grant in grants]
    return named + [(family, text) for family, texts in SENTENCES.items() for text in texts for _ in range(len(grants))]


def _presence(rows: list[str], place: dict[str, int]) -> np.ndarray:
    out = np.zeros((len(rows), len(place)), dtype=np.float32)
    for k, row in enumerate(rows):
        out[k, [place[g] for g in _ngrams(row) if g in place]] = 1
    return out


def _fit(families: list[str], notices: list[tuple[str, str]], plain: list[str], place: dict[str, int], penalty: float, steps: int):
    """Weights and intercepts by proximal gradient steps with momentum; both kinds of text weigh the same."""
    shuffled = random.Random(7)
    texts = []
    for k, (_, notice) in enumerate(notices):
        # Some notices lack words, and some stand in other text.
        kept = [w for w in notice.split() if k % 3 or shuffled.random() > 0.1]
        texts.append(" ".join([*(shuffled.choice(plain).split()[:12] if k % 4 == 1 else []), *kept]))
    rows = [*texts, *plain, *ORDINARY * 5]
    x, y = _presence(rows, place), np.zeros((len(rows), len(families) + 1), dtype=np.float32)
    labels = [families.index(family) for family, _ in notices]
    y[np.arange(len(rows)), labels + [len(families)] * (len(rows) - len(labels))] = 1
    each = y.sum(axis=0)
    weight = (y / np.maximum(each, 1)).sum(axis=1) / len(each)
    weight[len(labels) :] *= 4
    weight = (weight / weight.sum())[:, None]
    w, b = np.zeros((len(place), len(families)), dtype=np.float32), np.full(len(families), -3.0, dtype=np.float32)
    ahead, before, rate = w, w, 2.0
    for step in range(steps):
        off = ((_probabilities(x @ ahead + b) - y) * weight)[:, :-1]
        w = ahead - rate * (x.T @ off)
        w = np.sign(w) * np.maximum(np.abs(w) - rate * penalty, 0)
        ahead, before = w + step / (step + 3) * (w - before), w
        b = b - rate * off.sum(axis=0)
    return w, b


def _threshold(families: list[str], scores: np.ndarray, labels: list[str | None]) -> float:
    """The least probability from which on so many predictions as wanted are right."""
    found = _probabilities(scores)[:, :-1]
    best = found.max(axis=1)
    right = np.array([families[k] == label for k, label in zip(found.argmax(axis=1), labels, strict=True)])
    order = np.argsort(-best)
    precise = np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= MIN_PRECISION
    enough = np.flatnonzero(precise)
    return float(np.clip(best[order][enough[-1]] if len(enough) else 0.95, 0.5, 0.95))


def fit_licence_model(paragraphs: list[str], penalty: float = 0.001, steps: int = 250) -> LicenceModel:
    """Fits the classifier; ``paragraphs`` are examples of text without a licence.

    A first fit without every other way to grant and half of the paragraphs sets the threshold
    on these; the model is then fitted on all.
    """
    plain = [p for p in paragraphs if p.strip()] or ["text"]
    families = [*NAMES, *(f for f in SENTENCES if f not in NAMES)]
    notices = _notices(GRANTS)
    features = sorted({g for _, notice in notices for g in _ngrams(notice)})
    place = {g: k for k, g in enumerate(features)}
    w, b = _fit(families, _notices(GRANTS[::2]), plain[::2], place, penalty, steps)
    unseen = [(f, t) for f, t in _notices(GRANTS[1::2])] + [(None, p) for p in plain[1::2]]
    threshold = _threshold(families, _presence([t for _, t in unseen], place) @ w + b, [f for f, _ in unseen])
    w, b = _fit(families, notices, plain, place, penalty, steps)
    used = np.flatnonzero(np.abs(w).max(axis=1) > 0)
    usual = Counter(word for p in plain for word in set(_normal(p).split()))
    return LicenceModel(
        families,
        {features[k]: [round(float(v), 5) for v in w[k]] for k in used},
        [float(v) for v in b],
        threshold,
        # Of each n-gram the word that other text has least.
        sorted({min(features[k].split(), key=lambda word: (usual[word], word)) for k in _cues(w, b, threshold)}),
    )


def _templates(family: str) -> list[list[str]]:
    """The telling words of each name and sentence of a family."""
    if family == "other":
        return [["license"], ["licence"], ["licensed"]]
    found = set()
    for text in NAMES.get(family, []) + SENTENCES.get(family, []):
        words = frozenset(_normal(text).split()) - {"a", "an", "the"}
        # A number tells more than nothing if there is but one other word.
        words = words - _FILLING if len(words - _FILLING) > 1 else words
        found |= {words | {grant} for grant in _GRANTING} if words <= _AMBIGUOUS else {words}
    return [sorted(words) for words in sorted(found, key=sorted)]


def sample_paragraphs(documents: DataFrame, text_column: str = "text") -> list[str]:
    """Paragraphs without a word of licences, from the distinct texts with the smallest hashes."""
    texts = documents.select(F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text")).where("text is not null")
    keys = [row.key for row in texts.select("key").distinct().orderBy("key").limit(SAMPLE_DOCUMENTS).collect()]
    chosen = texts.where(F.col("key").isin(keys)).select("key", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    rows = chosen.distinct().orderBy("key", "text").collect()
    lines = (line for row in rows for line in row.text.split("\n"))
    return [x for x in lines if not re.search("licen|copyright|rights", x, re.IGNORECASE)][:SAMPLE_PARAGRAPHS]


def find_licences(documents: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, licences) of every document.

    ``licences`` lists the paragraphs with a confirmed notice: ``position`` of the line (from
    0), ``family``, ``probability`` and ``shared``, the part of the closest notice's words
    found in it.  Null and empty texts have none.  Every row gets a result of its own, also
    if it repeats an id.  Other columns are ignored.
    """
    features = F.array(
        *(F.struct(F.lit(g).alias("ngram"), F.array(*map(F.lit, w)).alias("weights")) for g, w in model.weights.items())
    )
    notices = F.array(
        *(
            F.struct(F.lit(k).alias("family"), F.array(*map(F.lit, words)).alias("words"))
            for k, family in enumerate(model.families)
            for words in _templates(family)
        )
    )
    intercepts = F.array(*map(F.lit, model.intercepts))

    def words_of(line: Column, position: Column) -> Column:
        return F.struct(position.alias("position"), F.split(F.lower(line), _BETWEEN_WORDS).alias("words"))

    def judge(line: Column) -> Column:
        text = F.concat(F.lit(" "), F.array_join(line["words"], " "), F.lit(" "))
        scores = F.aggregate(
            F.flatten(F.transform(F.array(text), lambda t: F.filter(features, lambda f: F.contains(t, f["ngram"])))),
            intercepts,
            lambda total, f: F.zip_with(total, f["weights"], lambda a, b: a + b),
            lambda total: F.transform(total, F.exp),
        )
        return F.struct(line["position"].alias("position"), line["words"].alias("words"), scores.alias("odds"))

    # Words are looked up by hash, so a line costs the same however many cues there are.
    cues = F.array(*map(F.lit, model.cues))
    possible = F.filter(F.transform(lines_of(F.col("text")), words_of), lambda line: F.arrays_overlap(line["words"], cues))
    judged = F.transform(possible, judge)

    def predicted(line: Column) -> Column:
        best = F.array_max(line["odds"])
        family = F.array_position(line["odds"], best).cast("int") - 1
        words = line["words"]
        shared = F.transform(
            F.filter(notices, lambda n: n["family"] == family),
            lambda n: F.size(F.array_intersect(n["words"], words)) / F.size(n["words"]),
        )
        return F.struct(
            line["position"].alias("position"),
            F.get(F.array(*map(F.lit, model.families)), family).alias("family"),
            (best / (1 + F.aggregate(line["odds"], F.lit(0.0), lambda a, b: a + b))).alias("probability"),
            F.array_max(shared).alias("shared"),
        )

    likely = F.filter(
        judged,
        lambda x: F.array_max(x["odds"]) >= model.threshold * (1 + F.aggregate(x["odds"], F.lit(0.0), lambda a, b: a + b)),
    )
    return (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
        .select("id", likely.alias("likely"))
        .select(F.col("id").alias(id_column), F.filter(F.transform("likely", predicted), lambda x: x["shared"] >= MIN_SHARED).alias("licences"))
    )
