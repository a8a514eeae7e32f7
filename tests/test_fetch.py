"""Fetching and listing through a fetcher that answers from a table the test makes up."""

from __future__ import annotations

import json
import os
import time
import uuid

from nestmart.sources import fetch
from nestmart.sources.fetch import fetch_documents, fetch_pending, list_urls

API = "https://catalog.example.test/api/v2"


class TableFetcher:
    """Made-up answers: a listing of three creatures, one throttled URL and one broken body."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url):
        pages = {
            f"{API}/creature/": (200, json.dumps({"count": 3, "results": [{"name": "a", "url": f"{API}/creature/1/"}]})),
            f"{API}/creature/?limit=3": (200, json.dumps({"count": 3, "results": [
                {"name": "a", "url": f"{API}/creature/1/"}, {"name": "b", "url": f"{API}/creature/2/"},
                {"name": "c", "url": f"{API}/creature/3"}]})),
            f"{API}/type/": (200, "None"),
            f"{API}/creature/1/": (200, '{"id": 1}'),
            f"{API}/creature/2/": (429, '{"detail": "slow down"}'),
        }
        if url == f"{API}/creature/3":
            raise ConnectionError("made-up network failure")
        return pages.get(url, (404, '{"detail": "Not found."}'))


def test_fetch_records_body_or_error_per_url(spark):
    urls = spark.createDataFrame([(f"{API}/creature/{i}/",) for i in (1, 2)] + [(f"{API}/creature/3",)], "url string")
    got = {r.url: r for r in fetch_documents(urls, TableFetcher(), workers=2, per_sec=0, retries=2, busy_wait=0).collect()}
    assert got[f"{API}/creature/1/"].status == 200 and got[f"{API}/creature/1/"].error is None
    assert got[f"{API}/creature/2/"].status == 429 and got[f"{API}/creature/2/"].attempts == 3
    assert got[f"{API}/creature/3"].status is None and "ConnectionError" in got[f"{API}/creature/3"].error


def test_list_urls_asks_for_the_whole_count(spark):
    endpoints = spark.createDataFrame([(f"{API}/creature/",), (f"{API}/type/",)], "url string")
    got = sorted(tuple(r) for r in list_urls(endpoints, TableFetcher(), per_sec=0).collect())
    assert got == [(f"{API}/creature/", f"{API}/creature/1/"), (f"{API}/creature/", f"{API}/creature/2/"),
                   (f"{API}/creature/", f"{API}/creature/3")]


class CountingFetcher:
    """Notes every request as a file; ends its process at one URL while that is given."""

    def __init__(self, folder: str, deadly: str | None = None, busy: str | None = None):
        self.folder, self.deadly, self.busy = folder, deadly, busy

    def __call__(self, url):
        if url == self.deadly:
            os._exit(1)
        open(os.path.join(self.folder, f"{url.split('/')[-2]}-{uuid.uuid4().hex}"), "w").close()
        return (429, None) if url == self.busy else (200, "{}")


def test_a_broken_off_run_goes_on_where_it_ended(spark, tmp_path):
    urls = spark.createDataFrame([(f"{API}/creature/{k}/",) for k in range(40)], "url string")
    table, calls = str(tmp_path / "answers"), tmp_path / "calls"
    calls.mkdir()
    options = {"workers": 1, "piece": 5, "per_sec": 0, "retries": 0}
    held = 0
    for deadly in range(40):  # until a run breaks off after its first piece
        try:
            fetch_pending(urls, CountingFetcher(str(calls), f"{API}/creature/{deadly}/"), table, **options)
        except Exception:
            held = spark.read.parquet(table).count() if os.path.isdir(table) else 0
        if held:
            break
    settled = {r.url.split("/")[-2] for r in spark.read.parquet(table).collect()}
    assert 0 < len(settled) < 40
    before = {name: sum(f.startswith(f"{name}-") for f in os.listdir(calls)) for name in settled}
    done = fetch_pending(urls, CountingFetcher(str(calls), busy=f"{API}/creature/{({*map(str, range(40))} - settled).pop()}/"), table, **options)
    assert done.count() == done.select("url").distinct().count() == 40 and done.where("status = 429").count() == 1
    assert before == {name: sum(f.startswith(f"{name}-") for f in os.listdir(calls)) for name in settled}
    # Only the busy URL is asked again.
    again = fetch_pending(urls, CountingFetcher(str(calls)), table, **options)
    assert again.count() == 41 and again.where("status = 200").count() == 40


def test_waits_grow_while_the_service_is_busy(spark):
    urls = spark.createDataFrame([(f"{API}/creature/2/",)], "url string")
    start = time.monotonic()
    (row,) = fetch_documents(urls, TableFetcher(), workers=1, per_sec=0, retries=2, busy_wait=0.5).collect()
    assert row.attempts == 3 and time.monotonic() - start >= 0.5 + 1.0


def test_a_piece_reads_its_own_urls_alone(spark, tmp_path, monkeypatch):
    pieces = []

    def noted(urls, *args, **options):
        pieces.append((set(urls.inputFiles()), {row.url for row in urls.collect()}))
        return fetch_documents(urls, *args, **options)

    monkeypatch.setattr(fetch, "fetch_documents", noted)
    urls = {f"{API}/creature/{k}/" for k in range(40)}
    table = str(tmp_path / "answers")
    fetch_pending(spark.createDataFrame([(u,) for u in urls], "url string"), TableFetcher(), table, workers=1, piece=10, per_sec=0, busy_wait=0)
    assert len(pieces) == 4 and set.union(*(asked for _, asked in pieces)) == urls
    files = [file for read, asked in pieces if asked for file in read]
    assert files and len(files) == len(set(files))
