"""Landing round trips and the rule that only the session's own tables are replaced."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

import oracle
from nestmart.sources.landing import read_documents, write_documents
from nestmart.sources.tables import write_table
from nestmart.workspace import Workspace

SCHEMA = "id bigint, at timestamp, name string, tags array<bigint>, m array<struct<k: bigint, v: bigint>>"


def _docs(spark):
    at = dt.datetime(2026, 1, 5, 8, 26, 51, 683951)
    rows = [(1, at, "o'neil", [3, 3, 1], [(1, 50), (2, None)]), (2, None, None, [], []), (3, at, " Spaced ", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_landing_round_trip_keeps_everything(spark):
    path = Workspace.of(spark).fresh("landing", "round_trip")
    write_documents(_docs(spark), path)
    back = read_documents(spark, path, SCHEMA)
    assert oracle.rows_of_df(back) == oracle.rows_of_df(_docs(spark))
    write_documents(_docs(spark), path)  # a rerun replaces the session's own landing
    assert read_documents(spark, path, SCHEMA).count() == 3


def test_paths_outside_the_workspace_are_never_replaced(spark, scratch):
    target = f"{scratch}/table"
    write_table(_docs(spark), target)
    with pytest.raises(AnalysisException):
        write_table(_docs(spark), target)
    with pytest.raises(AnalysisException):
        write_documents(_docs(spark), target)
    assert spark.read.parquet(target).count() == 3


def test_lines_are_written_in_order_whatever_their_partition(spark, scratch):
    from nestmart.sources.csvfile import write_lines

    lines = spark.createDataFrame([(3, "c"), (1, "header"), (2, "b")], "line_no int, line string").repartition(3)
    write_lines(lines, f"{scratch}/out")
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["header", "b", "c"]


def test_append_new_leaves_held_rows_alone(spark, scratch):
    from nestmart.sources.tables import append_new

    for rows in ([(1, None)], [(1, None), (2, "b")], [(2, "b")]):
        append_new(spark.createDataFrame(rows, "k int, v string"), f"{scratch}/log")
    assert sorted(r.k for r in spark.read.parquet(f"{scratch}/log").collect()) == [1, 2]
