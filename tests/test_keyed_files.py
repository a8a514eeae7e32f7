"""Files that hold one object keyed by document id; names and texts in them are made up."""

from __future__ import annotations

import json

from nestmart.functions.jsontext import json_from_literal
from nestmart.sources.keyed import load_keyed_files, read_keyed_files

NAMES = ["farfetch'd", 'say "hi"', """both ' and ".""", " Flabébé ", "back\\slash \\x41", "no\xa0break\ttab", "None, True: null", None, ""]
DOCUMENTS = {
    str(k): {"id": k, "name": name, "moves": [{"id": "7"}, {"id": None}, {"id": "7"}], "is_default": True, "height": 1.5}
    for k, name in enumerate(NAMES)
}


def land(spark, folder: str, resource: str, name: str, text: str) -> None:
    rows = spark.createDataFrame([(resource, name, text)], "resource string, file_name string, value string")
    rows.write.mode("append").partitionBy("resource", "file_name").text(folder)


def test_literals_become_json(spark):
    texts = [str(DOCUMENTS), json.dumps(DOCUMENTS), json.dumps(DOCUMENTS, ensure_ascii=False)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(json_from_literal("text")).collect()
    assert [r[0] for r in rows[1:]] == texts[1:]
    # Single quotes stay, as the parser takes them.
    read = spark.read.option("allowSingleQuotes", "true").json(spark.createDataFrame([rows[0]], "value string").rdd.map(lambda r: r.value)).first()
    assert [read[k]["name"] for k in DOCUMENTS] == NAMES


def test_every_member_is_a_row_and_a_second_load_changes_nothing(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/documents"
    land(spark, landing, "creature", "a/1.jsonl", str(DOCUMENTS))
    land(spark, landing, "generation", "a/1.jsonl", json.dumps({"3": {"name": "iii", "member_species": [{"id": "5", "name": "x"}]}}))
    land(spark, landing, "creature", "empty", "{}")
    land(spark, landing, "creature", "broken", "{'1': {'name'")
    expected = {("creature", "a/1.jsonl", k, name, (7, None, 7)) for k, name in enumerate(NAMES)}
    expected.add(("generation", "a/1.jsonl", 3, "iii", (5,)))
    rows = lambda df: sorted(((*r[:4], tuple(r.link_ids)) for r in df.collect()), key=str)
    assert rows(load_keyed_files(spark, landing, table)) == sorted(expected, key=str)
    assert rows(load_keyed_files(spark, landing, table)) == sorted(expected, key=str)
    land(spark, landing, "creature", "b", "{'9': {}, 'x': {'name': 'no number'}}")
    assert rows(load_keyed_files(spark, landing, table)) == sorted(expected | {("creature", "b", 9, None, ())}, key=str)


def test_documents_are_read_with_any_type(spark, scratch):
    land(spark, f"{scratch}/l", "type", "t", "{'type': [{'id': '1', 'name': 'normal'}], 'other': [{'name': 'x'}]}")
    found = read_keyed_files(spark, f"{scratch}/l", "array<struct<id: string, name: string>>").collect()
    assert {r.key: [tuple(d) for d in r.document] for r in found} == {"type": [("1", "normal")], "other": [(None, "x")]}
