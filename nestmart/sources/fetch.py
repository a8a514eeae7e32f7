"""Fetching one JSON body per URL of a work list, on the executors.

The work list is split over ``workers`` tasks; each task fetches its URLs one after
another, sleeping so that it sends at most ``per_sec`` requests a second, and retries a
failed request a bounded number of times, after growing waits if the service is busy.  Every URL yields one row, with the body or the
error.  The fetcher is an argument (any picklable callable ``url -> (status, body)``), so a
job can fetch from the live service or replay recorded responses.  Spark may run a task
twice, so write the result before using it again instead of fetching anew.
``fetch_pending`` does so piece by piece and takes up a broken-off work list where it ended.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestmart.functions.jsontext import with_parsed
from nestmart.sources.tables import append_table, read_table_or_empty
from nestmart.workspace import Workspace, checkpoint_dir

# The fetch loop and fetchers run in Python workers; ship their code with each task so the
# executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "url string, status int, body string, error string, attempts int, fetched_at timestamp"

Fetcher = Callable[[str], tuple[int | None, str | None]]


class HttpFetcher:
    """GET a URL with the standard library; returns the status and the decoded body."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


#: Answers handed on at a time, and the longest wait for a busy service in seconds.
CHUNK = 100
LONGEST_WAIT = 60.0


def _retryable(status: int | None) -> bool:
    return status is None or status == 429 or status >= 500


def _fetch_partition(fetcher: Fetcher, per_sec: float, retries: int, busy_wait: float):
    gap = 1.0 / per_sec if per_sec > 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for urls in (batch["url"][at : at + CHUNK] for batch in batches for at in range(0, len(batch), CHUNK)):
            out = []
            for url in urls:
                status, body, error, attempts, pause = None, None, None, 0, busy_wait
                while attempts <= retries:
                    wait = last + gap - time.monotonic()
                    if status == 429 or status == 503:
                        wait, pause = max(wait, pause), min(2 * pause, LONGEST_WAIT)
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    attempts += 1
                    try:
                        status, body = fetcher(url)
                        error = None
                    except Exception as err:  # network errors become data, one row per URL
                        status, body, error = None, None, f"{type(err).__name__}: {err}"
                    if not _retryable(status):
                        break
                if error is None and status != 200:
                    error = f"status {status}"
                out.append((url, status, body, error, attempts, pd.Timestamp.now(tz="UTC")))
            yield pd.DataFrame(out, columns=["url", "status", "body", "error", "attempts", "fetched_at"])

    return run


def fetch_documents(urls: DataFrame, fetcher: Fetcher, workers: int = 2, per_sec: float = 5.0,
                    retries: int = 2, busy_wait: float = 1.0) -> DataFrame:
    """``url, status, body, error, attempts, fetched_at`` for every URL of ``urls``.

    ``workers`` bounds the concurrent requests (one task each) and ``per_sec`` the rate of
    each worker, as a polite crawler must.  After a status of 429 or 503 a worker waits
    ``busy_wait`` seconds, and twice as long each further time for the same URL.
    """
    work = urls.select(F.col("url").cast("string")).repartition(workers, "url")
    return work.mapInPandas(_fetch_partition(fetcher, per_sec, retries, busy_wait), FETCH_SCHEMA)


def fetch_pending(urls: DataFrame, fetcher: Fetcher, table: str, workers: int = 2, piece: int = 1000,
                  **options) -> DataFrame:
    """Fetch the URLs that ``table`` has no final answer for and append what comes; returns the table.

    The work list is taken in pieces of about ``piece`` URLs for each worker, and each piece is
    written before the next begins.  A run that breaks off has lost no more than the piece it was
    at, and the next run goes on from there.  An answer is final unless the request failed or
    the service was busy or broken; such URLs are asked again by the next run.
    """
    spark = urls.sparkSession
    answers = read_table_or_empty(spark, table, FETCH_SCHEMA)
    final = answers.where("status is not null and status <> 429 and status < 500").select("url")
    checkpoint_dir(spark)
    pending = urls.select(F.col("url").cast("string")).distinct().join(final, "url", "left_anti").checkpoint(eager=True)
    pieces = -(-pending.count() // (workers * piece))
    # A folder for each piece, so that a piece reads its own URLs and not the whole list.
    dealt = Workspace.of(spark).fresh("pending")
    numbered = pending.withColumn("piece", F.pmod(F.xxhash64("url"), F.lit(max(pieces, 1))).cast("int"))
    numbered.repartition("piece").write.partitionBy("piece").parquet(dealt)
    for number in range(pieces):
        part = read_table_or_empty(spark, f"{dealt}/piece={number}", "url string")
        append_table(fetch_documents(part, fetcher, workers, **options), table)
    return read_table_or_empty(spark, table, FETCH_SCHEMA)


# Fields of a listing page that the URL lister reads.
_LISTING_PAGE = "struct<count: string, results: array<struct<name: string, url: string>>>"


def _listed(pages: DataFrame) -> DataFrame:
    parsed = with_parsed(pages, "body", _LISTING_PAGE, "_page")
    return parsed.filter((F.col("status") == 200) & F.col("_page").isNotNull())


def list_urls(endpoints: DataFrame, fetcher: Fetcher, workers: int = 2, per_sec: float = 5.0,
              retries: int = 2) -> DataFrame:
    """Every URL a listing endpoint holds: ``endpoint, url``.

    Each endpoint in ``endpoints.url`` is asked once for its ``count`` and then once more
    with ``?limit=<count>``; the second answer's ``results[].url`` are exploded into rows.
    Endpoints whose answers fail or do not parse list nothing; the raw answers are what
    :func:`fetch_documents` returns for them.
    """
    first = _listed(fetch_documents(endpoints.select("url"), fetcher, workers, per_sec, retries))
    sized = first.select(
        F.col("url").alias("endpoint"),
        F.concat(
            F.regexp_replace("url", r"[?#].*$", ""), F.lit("?limit="), F.col("_page.count").try_cast("bigint")
        ).alias("url"),
    ).filter(F.col("url").isNotNull())
    second = _listed(fetch_documents(sized, fetcher, workers, per_sec, retries))
    back = sized.select("endpoint", F.col("url").alias("_asked"))
    answers = second.join(back, second["url"] == back["_asked"]).select("endpoint", "_page")
    return answers.select("endpoint", F.explode("_page.results.url").alias("url"))
