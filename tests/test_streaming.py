"""Streaming jobs converge to the batch results, across restarts, on files the tests write."""

from __future__ import annotations

import json
import os

import pytest

import catalogue_fixture as fx
from nestmart.plans import fetches, runlog
from nestmart.streaming.ingest import auto_ingest
from nestmart.streaming.merge import category_counts_snapshot, current_snapshot, merge_staged_changes
from nestmart.streaming.runlog import stream_run_log

import oracle


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _land(base, rows):
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    for name, lines in by_file.items():
        path = os.path.join(base, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            for r in lines:
                rec = {"line_no": r["line_no"], "url": r["url"], "status": r["status"], "body": r["body"],
                       "fetched_at": r["fetched_at"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")}
                out.write(json.dumps(rec) + "\n")


def _fetch_rows():
    rows = list(fx.base_tables()["creature_fetches"])
    later = "landing/creature/dt=2026-01-12/run-00000003.jsonl"
    # bee changes categories, gnu arrives late with an older fetch, one row is a repeat.
    rows.append(fx.fetch_row(later, 1, f"{fx.API}/creature/2/", 500, 200,
                             fx.creature_body(2, ("bee", 1, [3], [1], {1: 10}, {}))))
    rows.append(fx.fetch_row(later, 2, f"{fx.API}/creature/7/", -500, 200,
                             fx.creature_body(7, ("old gnu", 9, [2], [], {}, {}))))
    rows.append(fx.fetch_row(later, 2, f"{fx.API}/creature/7/", -500, 200,
                             fx.creature_body(7, ("old gnu", 9, [2], [], {}, {}))))
    rows.append(fx.fetch_row(later + ".tmp", 1, f"{fx.API}/creature/5/", 900, 200, fx.creature_body(1)))
    rows.append(fx.fetch_row(later, 3, f"{fx.API}/creature/4/", 600, 500, "<html>busy</html>"))
    return rows


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("streams"))
    base, staging, state = f"{work}/files", f"{work}/staging", f"{work}/state"
    rows = _fetch_rows()
    os.makedirs(f"{base}/landing/creature", exist_ok=True)
    first = [r for r in rows if "run-00000003" not in r["file_name"]]
    second = [r for r in rows if "run-00000003" in r["file_name"]]
    for wave in (second, first):  # files arrive out of time order
        _land(base, wave)
        _run(auto_ingest(spark, base, "creature", staging, f"{work}/ck_ingest", max_files_per_trigger=1))
        _run(merge_staged_changes(spark, staging, state, f"{work}/ck_merge", f"{work}/quarantine"))
    _run(auto_ingest(spark, base, "creature", staging, f"{work}/ck_ingest"))
    _run(merge_staged_changes(spark, staging, state, f"{work}/ck_merge", f"{work}/quarantine"))
    tables = fx.base_tables()
    tables["creature_fetches"] = rows
    batch_root = fx.write_tables(spark, tables, f"{work}/raw")
    return {"staging": staging, "state": state, "raw": batch_root}


def test_ingest_stages_each_line_once_and_skips_partial_files(spark, streamed):
    staged = spark.read.parquet(f"{streamed['staging']}/resource=creature")
    keys = [(r.file_name, r.line_no) for r in staged.collect()]
    assert len(keys) == len(set(keys)) == 7 + 3
    assert not any(k[0].endswith(".tmp") for k in keys)


def test_merged_current_equals_batch_upsert(spark, streamed):
    cols = ["entity_id", "fetched_at", "entity_name", "family_id", "tag_ids", "category_ids", "metrics", "history"]
    streamed_docs = oracle.rows_of_df(current_snapshot(spark, streamed["state"]).select(*cols))
    batch_docs = oracle.rows_of_df(fetches.current_creatures(spark, streamed["raw"]).select(*cols))
    assert streamed_docs == batch_docs
    names = {r.entity_id: r.entity_name for r in current_snapshot(spark, streamed["state"]).collect()}
    assert names[7] == "gnu"  # the late older fetch did not win


def test_category_counts_follow_replaced_documents(spark, streamed):
    got = {r.category_id: r.creatures for r in category_counts_snapshot(spark, streamed["state"]).collect()}
    # bee moved from {red, blue} to {green}
    assert got == {1: 3, 2: 1, 3: 3, 4: 1}


LOG_LINES = {
    # Made-up crawler logs with a traceback, a cut-off line and a year-first timestamp.
    "logs/crawler-000-0001.log": [
        "",
        "[21-01-2026 04:10:52: INFO] Start getting content for 12 urls",
        "[21-01-2026 04:11:33: ERROR] Request to https://x.test/api/v2/creature/5/ failed with status 429",
        "Traceback (most recent call last):",
        "ValueError: Expecting value",
        "[21-01-2026 04:13:27: INFO] Finish getting content. The current queue size is 0 urls",
    ],
    "logs/crawler-000-0002.log": [
        "",
        "[2026-01-22 04:10:52: INFO] year first",
        "orphan continuation",
        "[22-01-2026 05:00:00: WARNING] Request to https://x.test/api/v2/creature/6/ failed with status 500",
        "[22-01-2026 05:0",
    ],
}


def test_log_stream_equals_batch_parse(spark, tmp_path):
    base = str(tmp_path / "files")
    os.makedirs(f"{base}/logs", exist_ok=True)
    names = sorted(LOG_LINES)
    for i, name in enumerate(names):
        with open(os.path.join(base, name), "w", encoding="utf-8") as out:
            out.write("\n".join(LOG_LINES[name]))
        _run(stream_run_log(spark, base, str(tmp_path / "records"), str(tmp_path / "bad"), str(tmp_path / "ck")))
    _run(stream_run_log(spark, base, str(tmp_path / "records"), str(tmp_path / "bad"), str(tmp_path / "ck")))
    streamed = spark.read.parquet(str(tmp_path / "records"))
    rows = [(n, i + 1, line) for n in names for i, line in enumerate(LOG_LINES[n])]
    batch, malformed = runlog.parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    assert oracle.rows_of_df(streamed) == oracle.rows_of_df(batch)
    messages = {(r.file_name, r.line_no): r.message for r in streamed.collect()}
    assert messages[("logs/crawler-000-0001.log", 3)].endswith("\nTraceback (most recent call last):\nValueError: Expecting value")
    assert {(r.line_no) for r in malformed.collect()} == {2, 3, 5}
    durations = {r.file_name: r for r in runlog.run_durations(batch).collect()}
    assert durations["logs/crawler-000-0001.log"].seconds == 155
    assert durations["logs/crawler-000-0001.log"].failures == 1


def test_a_large_log_file_is_numbered_split_by_split(spark, tmp_path):
    """A made-up log with blank lines and tracebacks, read in splits far smaller than the file."""
    base = tmp_path / "files"
    (base / "logs").mkdir(parents=True)
    lines = []
    for k in range(900):
        lines += [f"[21-01-2026 04:{k % 60:02d}:11: ERROR] Request {k} failed"] + ["Traceback", "", f"ValueError: {k}"][: k % 4]
    names = ["logs/big.log", "logs/small.log"]
    for name, text in zip(names, (lines, lines[:5]), strict=True):
        (base / name).write_text("\n".join(text) + "\n")
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(str(base / "logs")).rdd.getNumPartitions() > 8
        _run(stream_run_log(spark, str(base), str(tmp_path / "records"), str(tmp_path / "bad"), str(tmp_path / "ck")))
    finally:
        for k, value in old.items():
            spark.conf.set(k, value)
    rows = [(n, i + 1, line) for n, text in zip(names, (lines, lines[:5]), strict=True) for i, line in enumerate(text)]
    batch, _ = runlog.parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    assert oracle.rows_of_df(spark.read.parquet(str(tmp_path / "records"))) == oracle.rows_of_df(batch)


def test_a_load_writes_one_file_for_each_date(spark, tmp_path):
    """Made-up rows; small partitions are not merged, as in a load of many gigabytes."""
    rows = spark.range(400).selectExpr(
        "concat('landing/creature/dt=2026-01-1', id % 3, '/run-', id % 30, '.jsonl') file_name", "cast(id as int) line_no",
        "'u' url", "timestamp'2026-01-01' fetched_at", "200 status", "'{}' body",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        fetches.stage_files(spark, rows, str(tmp_path / "staging"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    staged = spark.read.parquet(str(tmp_path / "staging"))
    assert staged.count() == 400 and len(staged.inputFiles()) == 3
