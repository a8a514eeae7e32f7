from __future__ import annotations

import datetime as dt
import json
import random

from nestmart.functions.jsontext import parse_variant
from nestmart.operators.variants import LEVELS, nested_fields
from nestmart.plans.trends import members_by_day
from nestmart.workspace import checkpoint_dir

TYPES = {type(None): "null", bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}


def fields_of(value, path="") -> set[tuple[str, str]]:
    members = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value]
    found = {(p, TYPES[type(v)]) for p, v in members}
    return found.union(*(fields_of(v, p) for p, v in members if isinstance(v, (dict, list))))


def test_fields_at_any_depth(spark):
    checkpoint_dir(spark)
    deep = {"end": 1}
    for k in range(2 * LEVELS + 3):
        deep = {"Down": deep, "k": k} if k % 3 else {"list": [deep, None, [k]]}
    documents = [
        {}, deep, {"a": None, "A": [], "b": [1, 2.5, 1e40, "x", None, {"c": {}}], "d": {"e f": True, "g.h": "i"}}, {"a": [[[]]]},
    ]
    rows = [(k, json.dumps(d)) for k, d in enumerate(documents)] + [(9, None), (10, "{'a': 1}"), (11, "[1]")]
    parsed = spark.createDataFrame(rows, "id int, body string").select("id", parse_variant("body").alias("doc"))
    found: dict[int, list] = {}
    for row in nested_fields(parsed, "doc", ["id"]).collect():
        found.setdefault(row.id, []).extend((f.path, f.type) for f in row.fields)
    assert all(len(fields) == len(set(fields)) for fields in found.values())
    assert {k: set(fields) for k, fields in found.items()} == {k: fields_of(d) for k, d in enumerate(documents)} | {10: {("a", "number")}}


def test_members_by_day_equal_looking_at_every_day(spark):
    """Entities gain, lose and regain members; one is fetched on every day and others once."""
    checkpoint_dir(spark)
    chance = random.Random(8)
    start = dt.datetime(2026, 1, 1, 3)
    rows = []
    for k in range(200):
        entity = chance.choice([1, 1, *range(2, 25)])
        at = start + dt.timedelta(days=chance.choice([0, 1, 2, 5, 6, 9]), hours=chance.randrange(3))
        members = chance.choice([[], [1], [1, 2, 2], [3, None], [None], [2, 3]])
        rows.append((entity, at, f"f{chance.randrange(3)}", k, members))
    expected = {}
    for day in {r[1].date() for r in rows}:
        latest = {}
        for row in sorted((r for r in rows if r[1].date() <= day), key=lambda r: r[1:4]):
            latest[row[0]] = {m for m in row[4] if m is not None}
        for members in latest.values():
            for member in members:
                expected[day, member] = expected.get((day, member), 0) + 1
    documents = spark.createDataFrame(rows, "entity_id long, fetched_at timestamp, file_name string, line_no int, kinds array<int>")
    found = members_by_day(documents.union(documents), "kinds").collect()
    assert {(r.day, r.member): r.holders for r in found} == expected and len(found) == len(expected)
    assert members_by_day(documents.limit(0), "kinds").count() == 0


def test_a_document_has_one_row_however_deep_it_is(spark):
    checkpoint_dir(spark)
    deep = {"end": None}
    for _ in range(100):
        deep = {"a": [deep, {"b": 1}]}
    parsed = spark.createDataFrame([(json.dumps(deep),)], "body string").select(parse_variant("body").alias("doc"))
    (row,) = nested_fields(parsed, "doc", []).collect()
    assert {(f.path, f.type) for f in row.fields} == fields_of(deep)
