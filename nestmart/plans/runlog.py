"""The crawler's text logs as a table of timestamped, levelled records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmart.functions.logtext import LOG_RECORD_PATTERN, record_time
from nestmart.operators.sequence import last_marked
from nestmart.plans.session import catalogue
from nestmart.sources.tables import append_new
from nestmart.workspace import checkpoint_dir

LINES_PER_BLOCK = 4096


def classify_lines(lines: DataFrame) -> DataFrame:
    """Give each non-blank line ``_kind`` (record, malformed or continuation) and, for
    continuations, ``_anchor``: the line number of the record they belong to.

    A continuation belongs to the nearest earlier non-blank line of its file when that line
    is a record or one of its continuations; otherwise it is malformed.
    """
    text = F.col("line")
    stamp = F.regexp_extract(text, LOG_RECORD_PATTERN, 1)
    ts = record_time(stamp)
    is_record = text.rlike(LOG_RECORD_PATTERN) & ts.isNotNull()
    kind = (
        F.when(is_record, F.lit("record"))
        .when(text.startswith("["), F.lit("malformed"))
        .otherwise(F.lit("continuation"))
    )
    body = lines.filter(F.trim(text) != "").select(
        "file_name", "line_no", "line", kind.alias("_kind"),
        F.when(is_record, ts).alias("ts"),
        F.when(is_record, F.regexp_extract(text, LOG_RECORD_PATTERN, 2)).alias("level"),
        F.when(is_record, F.regexp_extract(text, LOG_RECORD_PATTERN, 3)).alias("_first"),
    )
    marker = F.when(F.col("_kind") != "continuation", F.struct(F.col("line_no").alias("n"), F.col("_kind").alias("k")))
    # Lines are windowed in blocks of 4096 per file, so one huge log file is not one task.
    bucket = F.floor(F.col("line_no") / F.lit(LINES_PER_BLOCK))
    out = last_marked(body, "file_name", ["line_no"], marker, bucket, out="_a")
    resolved = (
        F.when(F.col("_kind") != "continuation", F.col("_kind"))
        .when(F.col("_a.k") == "record", F.lit("continuation"))
        .otherwise(F.lit("malformed"))
    )
    return out.withColumn("_kind", resolved).withColumn(
        "_anchor", F.when(F.col("_kind") == "continuation", F.col("_a.n"))
    ).drop("_a")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, malformed)`` from ``file_name, line_no, line`` rows.

    The classified lines feed the records, their continuations and the malformed lines, so
    they are stored once in the shared checkpoint folder rather than classified three times.
    """
    checkpoint_dir(lines.sparkSession)
    classified = classify_lines(lines).checkpoint(eager=True)
    records = classified.filter(F.col("_kind") == "record")
    cont = classified.filter(F.col("_kind") == "continuation").groupBy(
        "file_name", F.col("_anchor").alias("line_no")
    ).agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_more"))
    j = records.join(cont, ["file_name", "line_no"], "left")
    tail = F.array_join(F.transform(F.col("_more"), lambda x: x["line"]), "\n")
    message = F.when(F.col("_more").isNull(), F.col("_first")).otherwise(F.concat_ws("\n", F.col("_first"), tail))
    parsed = j.select("file_name", "line_no", "ts", "level", message.alias("message"))
    malformed = classified.filter(F.col("_kind") == "malformed").select("file_name", "line_no", "line")
    return parsed, malformed


def parse_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Crawler log lines as records; traceback lines join their record's message.

    Malformed lines go to a quarantine table and the records are appended to the run log.
    """
    c = catalogue(spark, root)
    parsed, malformed = parse_lines(c.raw("crawl_log").select("file_name", "line_no", "line").distinct())
    append_new(malformed, c.workspace.quarantine("crawl_log"))
    append_new(
        parsed.select("ts", "level", "message", F.col("file_name").alias("source")), c.workspace.table("run_log")
    )
    return parsed


START_PATTERN = r"^Start getting content for (\d+) urls$"
FINISH_PREFIX = "Finish getting content."


def run_durations(records: DataFrame) -> DataFrame:
    """Per log file with a start record: URLs queued, start and finish time, seconds, failures."""
    starts = records.filter(F.col("message").rlike(START_PATTERN)).groupBy("file_name").agg(
        F.min_by(F.struct("line_no", "ts", "message"), "line_no").alias("_s")
    )
    finishes = records.filter(F.col("message").startswith(FINISH_PREFIX)).select(
        "file_name", F.col("line_no").alias("_fl"), F.col("ts").alias("_fts")
    )
    j = starts.join(finishes, "file_name", "left").filter(
        F.col("_fl").isNull() | (F.col("_fl") > F.col("_s.line_no"))
    )
    first_finish = j.groupBy("file_name", "_s").agg(F.min_by("_fts", "_fl").alias("finished"))
    failures = records.filter(F.col("level").isin("WARNING", "ERROR")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("failures")
    )
    runs = starts.join(first_finish.drop("_s"), "file_name", "left").join(failures, "file_name", "left")
    return runs.select(
        "file_name",
        F.regexp_extract("_s.message", START_PATTERN, 1).cast("bigint").alias("urls"),
        F.col("_s.ts").alias("started"),
        "finished",
        (F.unix_seconds("finished") - F.unix_seconds(F.col("_s.ts"))).alias("seconds"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
    )


def crawl_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """How many URLs each crawler run queued and how long its fetching took."""
    c = catalogue(spark, root)
    parsed, _ = parse_lines(c.raw("crawl_log").select("file_name", "line_no", "line").distinct())
    return run_durations(parsed)


# -- Reference SQL (DuckDB over the raw tables) -------------------------------------------

_RECORDS_SQL = r"""
lines AS (SELECT DISTINCT file_name, line_no, line FROM crawl_log WHERE trim(line) <> ''),
kinds AS (
    SELECT *,
        CASE
            WHEN regexp_matches(line, '^\[(\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}): ([A-Z]+)\] (.*)$')
                 AND try_strptime(regexp_extract(line, '^\[(\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2})', 1), '%d-%m-%Y %H:%M:%S') IS NOT NULL
                THEN 'record'
            WHEN starts_with(line, '[') THEN 'malformed'
            ELSE 'continuation'
        END AS kind
    FROM lines
),
anchored AS (
    SELECT *,
        last_value(CASE WHEN kind <> 'continuation' THEN line_no END IGNORE NULLS)
            OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor_no,
        last_value(CASE WHEN kind <> 'continuation' THEN kind END IGNORE NULLS)
            OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor_kind
    FROM kinds
),
records AS (
    SELECT r.file_name, r.line_no,
        timezone('UTC', strptime(regexp_extract(r.line, '^\[(\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2})', 1), '%d-%m-%Y %H:%M:%S')) AS ts,
        regexp_extract(r.line, '^\[[^\]]*: ([A-Z]+)\] ', 1) AS level,
        regexp_extract(r.line, '^\[(\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}): ([A-Z]+)\] (.*)$', 3)
            || COALESCE((SELECT string_agg(chr(10) || c.line, '' ORDER BY c.line_no) FROM anchored c
                         WHERE c.file_name = r.file_name AND c.kind = 'continuation'
                           AND c.anchor_kind = 'record' AND c.anchor_no = r.line_no), '') AS message
    FROM kinds r WHERE r.kind = 'record'
)"""

PARSE_RUN_LOG_SQL = f"""WITH {_RECORDS_SQL}
SELECT file_name, line_no, ts, level, message FROM records
"""

CRAWL_RUN_DURATIONS_SQL = f"""WITH {_RECORDS_SQL},
starts AS (
    SELECT file_name, line_no, ts, CAST(regexp_extract(message, '^Start getting content for (\\d+) urls$', 1) AS BIGINT) AS urls
    FROM records WHERE regexp_matches(message, '^Start getting content for (\\d+) urls$')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1
),
finishes AS (
    SELECT s.file_name, min_by(r.ts, r.line_no) AS finished
    FROM starts s JOIN records r ON r.file_name = s.file_name AND r.line_no > s.line_no
        AND starts_with(r.message, 'Finish getting content.')
    GROUP BY s.file_name
),
failures AS (
    SELECT file_name, count(*) AS failures FROM records WHERE level IN ('WARNING', 'ERROR') GROUP BY file_name
)
SELECT s.file_name, s.urls, s.ts AS started, f.finished,
    CAST(epoch(f.finished) - epoch(s.ts) AS BIGINT) AS seconds, COALESCE(x.failures, 0) AS failures
FROM starts s LEFT JOIN finishes f ON f.file_name = s.file_name LEFT JOIN failures x ON x.file_name = s.file_name
"""
