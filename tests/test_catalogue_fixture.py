"""The marts on the hand-made catalogue, against results worked out by hand."""

from __future__ import annotations

import json

import pytest

import catalogue_fixture as fx
from nestmart.plans import exports, fetches, marts, star


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalogue"))
    return fx.write_tables(spark, fx.base_tables(), folder)


def rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_fact_fans_out_as_the_product_of_relations(spark, root):
    # 3x1x1x2 + 3x2x1x2 + 2x1x1x2 + 1x2x1x1 + 1x1x1x1 + 1x1x2x1 + 1x1x1x1 rows
    assert star.wide_fact(spark, root).count() == 6 + 12 + 4 + 2 + 1 + 2 + 1


def test_category_rank_gaps(spark, root):
    got = rows(marts.category_rank_gaps(spark, root))
    assert got == sorted(
        [("red", 4, None, 2), ("blue", 2, 2, 1), ("green", 2, 2, 1), ("gold", 1, 1, 1), ("void", 0, 1, None)], key=repr
    )


def test_tag_row_gaps(spark, root):
    got = rows(marts.tag_row_gaps(spark, root))
    assert got == sorted([("a", 5, None, 2), ("b", 3, 2, 1), ("c", 2, 1, 0), (None, 2, 0, 2)], key=repr)


def test_entity_total_score(spark, root):
    got = rows(marts.entity_total_score(spark, root))
    want = [("ant", 100), ("cat", 100), ("bee", 30), ("dog", 5), ("gnu", 2), ("fox", 1), ("eel", None)]
    assert got == sorted(want, key=repr)


def test_category_by_era(spark, root):
    df = marts.category_by_era(spark, root)
    assert df.columns == ["category_name", "e1", "e2", "e3", "e4"]
    want = [("blue", 1, 0, 2, 0), ("gold", 0, 1, 1, 1), ("green", 1, 1, 0, 0), ("red", 2, 0, 1, 0)]
    assert rows(df) == want


def test_effective_assignments_rules(spark, root):
    got = set(rows(marts.effective_assignments(spark, root)))
    assert (2, 3, 1) in got and (2, 3, 2) in got and (2, 1, 1) in got  # bee: history in era 2
    assert (3, 1, 2) not in got  # cat: history in the debut era adds nothing there
    assert (4, 5, 1) in got and (4, 2, 4) in got  # dog: era 5 does not exist yet is kept here
    assert (7, None, 1) in got  # gnu: family in no era


def test_export_tag_gaps_lines(spark, root):
    lines = [r.line for r in exports.export_tag_gaps_csv(spark, root).orderBy("line_no").collect()]
    assert lines == ["TAG_NAME,ENTITY_COUNT,NEXT_DIFF,PREV_DIFF", "a,5,,2", "b,3,2,1", "c,2,1,0", ",2,0,2"]


def test_top_rated_breaks_ties_by_name(spark, root):
    got = [tuple(r) for r in marts.top_rated_creatures(spark, root).orderBy("position").collect()]
    assert got[:3] == [(1, 1, "ant", 100), (2, 3, "cat", 100), (3, 2, "bee", 30)]
    assert got[-1] == (7, 5, "eel", None)


def _odd_tables():
    t = fx.base_tables()
    cf = t["creature_fetches"]
    extra_file = "landing/creature/dt=2026-01-11/run-00000002.jsonl"
    name = "o'neil"  # an apostrophe inside a single-quoted body stays double-quoted
    quoted = fx.creature_body(1, (name, 1, [2], [4], {1: 7}, {})).replace('"', "'").replace(f"'{name}'", f'"{name}"')
    odd = [
        fx.fetch_row(extra_file, 1, f"{fx.API}/creature/1", 100, 200, quoted),  # newer, no trailing slash
        fx.fetch_row(extra_file, 2, f"{fx.API}/creature/2/", 101, 200, "None"),
        fx.fetch_row(extra_file, 3, f"{fx.API}/creature/3/", 102, 200, fx.creature_body(3)[:40]),
        fx.fetch_row(extra_file, 4, f"{fx.API}/creature/4/", 103, 500, "<html>oops</html>"),
        fx.fetch_row(extra_file, 5, f"{fx.API}/creature/5/", 104, None, None),
        fx.fetch_row(extra_file + ".tmp", 1, f"{fx.API}/creature/6/", 105, 200, fx.creature_body(6)),
        fx.fetch_row(extra_file, 6, f"{fx.API}/creature/abc/", 106, 200, fx.creature_body(6)),
        fx.fetch_row(extra_file, 7, f"{fx.API}/creature/7/", 107, 200, json.dumps({"id": 7, "name": None})),
    ]
    # The same file loaded twice.
    t["creature_fetches"] = cf + odd + odd
    return t


@pytest.fixture(scope="module")
def odd_root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd_catalogue"))
    return fx.write_tables(spark, _odd_tables(), folder)


def test_quarantine_reasons(spark, odd_root):
    got = {(r.line_no, r.reason) for r in fetches.quarantine_bad_fetches(spark, odd_root).collect()
           if r.file_name.endswith("run-00000002.jsonl") or r.file_name.endswith(".tmp")}
    assert got == {(2, "unparsable"), (3, "unparsable"), (4, "http_error"), (5, "http_error"),
                   (1, "partial_file"), (6, "no_id"), (7, "no_name")}


def test_single_quoted_newer_fetch_wins(spark, odd_root):
    current = {r.entity_id: r for r in fetches.current_creatures(spark, odd_root).collect()}
    assert current[1].entity_name == "o'neil"
    assert current[1].category_ids == [2] and current[1].tag_ids == [4]
    assert current[2].entity_name == "bee"  # the unparsable later fetch does not replace it
    assert len(current) == 7


def test_repeated_load_counts_once(spark, odd_root):
    deduped = fetches.dedupe_repeated_loads(spark, odd_root)
    assert deduped.count() == 7 + 7
    trimmed = fetches.trim_creature_documents(spark, odd_root)
    assert trimmed.count() == 7 + 1
