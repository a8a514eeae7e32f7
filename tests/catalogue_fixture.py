"""A small hand-made catalogue, written as raw crawl tables.

All names and documents are made up for the tests.  Seven creatures over four eras cover
ties, zero counts, the nameless group, history in the debut era, an era that does not
exist, empty arrays and an unknown tag.
"""

from __future__ import annotations

import datetime as dt
import json
import os

API = "https://catalog.example.test/api/v2"
T0 = dt.datetime(2026, 1, 10, 12, 0, 0, tzinfo=dt.timezone.utc)

ERAS = {1: ("e1", [1, 2]), 2: ("e2", [3]), 3: ("e3", [4]), 4: ("e4", [])}
CATEGORIES = {1: "red", 2: "blue", 3: "green", 4: "gold", 5: "void"}
TAGS = {1: "a", 2: "b", 3: "c", 4: "d"}
METRICS = {1: "hp", 2: "atk"}

# id: (name, family, categories, tags, {metric: value}, {era: [categories]})
CREATURES = {
    1: ("ant", 1, [1], [1, 2, 3], {1: 50, 2: 50}, {}),
    2: ("bee", 1, [1, 2], [1, 2, 3], {1: 10, 2: 20}, {2: [1]}),
    3: ("cat", 2, [3], [1, 2], {1: 70, 2: 30}, {1: [2]}),
    4: ("dog", 3, [1, 3], [1], {1: 5}, {4: [4]}),
    5: ("eel", 4, [2], [], {}, {}),
    6: ("fox", 2, [4], [99], {1: 1}, {2: [2], 3: [3]}),
    7: ("gnu", 9, [1], [1], {1: 2}, {}),
}


def link(resource: str, rid: int, name: str = "x") -> dict:
    return {"name": name, "url": f"{API}/{resource}/{rid}/"}


def creature_body(cid: int, spec=None) -> str:
    name, family, cats, tags, metrics, history = spec or CREATURES[cid]
    doc = {
        "id": cid,
        "name": name,
        "species": link("creature-species", family),
        "types": [{"slot": i + 1, "type": link("type", c)} for i, c in enumerate(cats)],
        "moves": [{"move": link("move", t), "version_group_details": []} for t in tags],
        "stats": [{"base_stat": v, "effort": 0, "stat": link("stat", m, METRICS[m])} for m, v in metrics.items()],
        "past_types": [
            {"generation": link("generation", era), "types": [{"slot": 1, "type": link("type", c)} for c in cs]}
            for era, cs in history.items()
        ],
        "sprites": {},
    }
    return json.dumps(doc)


def generation_body(eid: int) -> str:
    name, families = ERAS[eid]
    return json.dumps({"id": eid, "name": name, "member_species": [link("creature-species", f, f"f{f}") for f in families]})


def listing_body(resource: str, names: dict[int, str]) -> str:
    results = [link(resource, i, n) for i, n in names.items()]
    return json.dumps({"count": len(results), "next": None, "previous": None, "results": results})


def fetch_row(file_name, line_no, url, minutes, status, body):
    return {
        "file_name": file_name, "line_no": line_no, "url": url,
        "fetched_at": T0 + dt.timedelta(minutes=minutes), "status": status, "body": body,
    }


def base_tables() -> dict[str, list[dict]]:
    creature_file = "landing/creature/dt=2026-01-10/run-00000001.jsonl"
    creatures = [
        fetch_row(creature_file, i, f"{API}/creature/{cid}/", i, 200, creature_body(cid))
        for i, cid in enumerate(CREATURES, start=1)
    ]
    era_file = "landing/generation/dt=2026-01-10/run-g001.jsonl"
    eras = [fetch_row(era_file, i, f"{API}/generation/{eid}/", i, 200, generation_body(eid)) for i, eid in enumerate(ERAS, 1)]
    listings = [
        {"page_url": f"{API}/type/?limit=5", "fetched_at": T0, "status": 200, "body": listing_body("type", CATEGORIES)},
        {"page_url": f"{API}/move/?limit=4", "fetched_at": T0, "status": 200, "body": listing_body("move", TAGS)},
    ]
    return {
        "creature_fetches": creatures,
        "generation_fetches": eras,
        "listing_fetches": listings,
        "crawl_log": [{"file_name": "logs/crawler-000-0000.log", "line_no": 1, "line": ""}],
    }


def write_tables(spark, tables: dict[str, list[dict]], folder: str) -> str:
    schemas = {
        "creature_fetches": "file_name string, line_no int, url string, fetched_at timestamp, status int, body string",
        "generation_fetches": "file_name string, line_no int, url string, fetched_at timestamp, status int, body string",
        "listing_fetches": "page_url string, fetched_at timestamp, status int, body string",
        "crawl_log": "file_name string, line_no int, line string",
    }
    for name, rows in tables.items():
        columns = [c.split()[0] for c in schemas[name].split(",")]
        records = [tuple(row.get(c) for c in columns) for row in rows]
        spark.createDataFrame(records, schemas[name]).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
