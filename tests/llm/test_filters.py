from __future__ import annotations

import re

from pyspark.sql import functions as F

from nestmart.llm.contamination import benchmark_hits, remove_contamination
from nestmart.llm.licences import find_licences, fit_licence_model, sample_paragraphs
from nestmart.llm.line_spread import remove_spread_lines
from nestmart.llm.quality import apply_quality_rules, quality_rules
from nestmart.llm.url_templates import judge_urls


def test_benchmark_hits_equal_a_search_for_each_window(spark, documents, texts, no_documents):
    words_of = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
    source = next(t for t in texts.values() if t and len(t) > 5000).split()
    items = [(1, " ".join(source[100:120])), (1, " ".join(source[100:120])), (2, "One, two: THREE"), (3, None), (None, " ".join(source[500:515]))]
    windows = {}
    for key, text in items:
        words = words_of(text)
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).update([str(key)] if key else [])
    expected = {}
    for key, text in texts.items():
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (window := tuple(words[k : k + size])) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[window]
        expected[key] = (len(words), sorted(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 60):
        found = benchmark_hits(documents, benchmark, block_bytes=block_bytes).collect()
        assert {r.id: (r.n_words, r.hit_words, r.items) for r in found} == expected
    clean = remove_contamination(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, (n, hit, _) in expected.items() if not hit or 20 * len(hit) < n}
    cut = {r.doc_id: r.text for r in remove_contamination(documents, benchmark, spans=True).collect()}
    assert len(cut) == len(texts) and not any(20 * len(expected[k][1]) >= expected[k][0] and cut[k] == texts[k] for k in cut if expected[k][1])
    assert benchmark_hits(no_documents, benchmark).count() == 0
    assert benchmark_hits(documents, benchmark.limit(0)).where("size(hit_words) > 0").count() == 0


def test_benchmark_hits_have_one_row_for_each_id_and_text(spark):
    rows = [(1, "one two three"), (1, "one two three"), (1, "four"), (None, "four"), (None, "four")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "two three"), (2, "four")], "item_id long, text string")
    for block_bytes in (1 << 20, 5):
        found = benchmark_hits(documents, benchmark, block_bytes=block_bytes).collect()
        assert sorted((r.id or 0, r.n_words, r.items) for r in found) == [(0, 1, ["2"]), (1, 1, ["2"]), (1, 3, ["1"])]


def test_quality_figures_and_depleted_documents(spark, documents, texts, no_documents):
    found = {r.id: r for r in quality_rules(documents).collect()}
    for key, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        places: dict[tuple[str, ...], list[int]] = {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k : k + 3]), []).append(k)
        repeated = len({k + step for at in places.values() if len(at) > 1 for k in at for step in range(3)})
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        row = found[key]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.kept == (not row.base_failed) == (len(words) >= 50 and 2 * repeated <= len(words))
    own = lambda k: " ".join(f"own{k}_{n}" for n in range(60))
    menu = " ".join(f"menu{n}" for n in range(200))
    rows = [(k, f"{menu}\n{own(k)}", "a.example") for k in range(6)] + [(9, f"{menu}\n{own(9)}", None)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = apply_quality_rules(pages, max_documents=5)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 9]
    assert quality_rules(no_documents).count() == 0


def test_boilerplate_lines_can_be_cut_from_the_documents_that_stay(spark):
    own = lambda k: " ".join(f"own{k}_{n}" for n in range(60))
    pages = spark.createDataFrame([(k, f"Home and more\n{own(k)}", "a.example") for k in range(7)], "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in apply_quality_rules(pages, max_documents=5, remove_lines=True).collect()}
    assert kept == {0: f"Home and more\n{own(0)}"} | {k: own(k) for k in range(1, 7)}


def test_spread_lines_stay_only_in_their_first_document(spark, documents, no_documents):
    rows = [(k, f"Own {k}\nShared  line\n", f"s{k}") for k in range(12)] + [(20, "shared line", "s20"), (21, None, None), (22, "", "s1")]
    found = remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    texts = {r.doc_id: r.text for r in found}
    assert texts == {0: "Own 0\nShared  line\n"} | {k: f"Own {k}\n" for k in range(1, 12)} | {21: None, 22: ""}
    same = remove_spread_lines(documents)
    assert same.exceptAll(documents).count() == 0 and same.count() == documents.count()
    assert remove_spread_lines(no_documents).count() == 0


def test_licence_notices_are_found_among_other_text(spark, documents, no_documents):
    model = fit_licence_model(sample_paragraphs(documents))
    # Phrasings and licences that the model was not fitted on.
    held_out = {
        "The tool is open source under Apache-2.0": "Apache",
        "Apache 2.0 licensed, contributions welcome": "Apache",
        "SPDX-License-Identifier: MIT": "MIT",
        "MIT © Jane Roe, see the LICENSE file for the license text": "MIT",
        "This module ships with a 3-clause BSD licence": "BSD",
        "This plugin is free software under GPL v2": "GPL",
        "may be copied under the terms of the GNU General Public License": "GPL",
        "The library may be linked under the LGPL, version 2.1": "LGPL",
        "Files are subject to the Mozilla Public License 2.0": "MPL",
        "Except where otherwise noted, content is licensed under a Creative Commons Attribution 4.0 licence": "CC BY",
        "Photo: J. Roe / CC BY-SA 3.0": "CC BY-SA",
        "Slides are shared under CC BY-NC 4.0": "CC BY-NC",
        "The dataset is dedicated to the public domain with CC0": "CC0",
        "© 2019 Example Ltd. All rights reserved": "All rights reserved",
        "Released under the Boost Software License 1.0": "other",
        "Licensed under the Academic Free License 3.0": "other",
        "Released under the terms of the Zope Public License": "other",
        "My driving licence expired under the old rules": None,
        "The Apache leader died in 1909": None,
        "Gun license applications rose again": None,
        "GNU is not Unix": None,
        "Der Wagen mit dem Kennzeichen steht unter der Brücke": None,
    }
    rows = [(k, f"Some words first\n{text}\nand more") for k, text in enumerate(held_out)] + [(99, None), (100, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(x.position, x.family) for x in r.licences] for r in find_licences(table, model).collect()}
    expected = {k: [(1, family)] if family else [] for k, family in enumerate(held_out.values())} | {99: [], 100: []}
    wrong = {list(held_out)[k]: found[k] for k in expected if found[k] != expected[k]}
    assert len(wrong) <= 2, wrong
    assert not found[99] and not found[100]
    assert find_licences(documents, model).where(F.size("licences") > 0).count() == 0
    assert find_licences(no_documents, model).count() == 0


def test_copies_of_a_text_count_once_in_the_licence_sample(spark):
    rows = [(f"text {k}",) for k in range(20) for _ in range(300)]
    assert sorted(sample_paragraphs(spark.createDataFrame(rows, "text string"))) == sorted(f"text {k}" for k in range(20))


def test_urls_by_rule_and_by_template(spark):
    rules = {"example.org/": "allow", "example.org/ads/": "block", "bad.example.net/x/1": "block"}
    urls = {
        "https://www.Example.org/ads/7?x#y": ("www.example.org", "/ads/7", "example.org/ads/", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://myexample.org/ads/7": ("myexample.org", "/ads/7", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = list(enumerate(urls)) + [(100 + k, f"http://bad.example.net/x/1{k}") for k in range(40)] + [(200, "http://bad.example.net/x/25")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert {k: found[k] for k in range(len(urls))} == dict(enumerate(urls.values()))
    assert found[200][2:] == (None, "block")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_sections_without_a_rule_are_not_blocked_for_other_sections(spark):
    """Most pages of the host are blocked, all in one section; nothing is known of two others."""
    rules = {"example.com/de/": "block", "example.com/fr/": "allow"}
    pages = {"de": 60, "fr": 20, "en": 30, "es": 5}
    rows = [(section, f"http://example.com/{section}/page{k}") for section, n in pages.items() for k in range(n)]
    for limit in (0.5, 0.3):
        found = judge_urls(spark.createDataFrame(rows, "page_id string, url string"), rules, max_blocked_share=limit)
        assert {(r.page_id, r.verdict) for r in found.collect()} == {("de", "block"), ("fr", "allow"), ("en", "allow"), ("es", "allow")}


def test_paths_that_differ_far_down_are_told_apart(spark):
    top = "example.com/a/b/c/d"
    rules = {f"{top}/ads/x": "block", f"{top}/news/x": "allow"}
    rows = [(f"{kind} {page[0]}", f"http://{top}/{kind}/{page}{k}") for kind in ("ads", "news") for page in ("x", "y") for k in range(40)]
    found = judge_urls(spark.createDataFrame(rows, "page_id string, url string"), rules).collect()
    assert {(r.page_id, r.verdict) for r in found} == {("ads x", "block"), ("ads y", "block"), ("news x", "allow"), ("news y", "allow")}
