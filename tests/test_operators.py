"""Operators against brute-force versions on small rows the tests build."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from nestmart.functions.csvtext import csv_line
from nestmart.functions.jsontext import is_json_object, parse_lenient
from nestmart.functions.urls import is_listing_url, last_numeric_id, resource_of
from nestmart.operators.approx import approx_distinct_per_group
from nestmart.operators.checks import key_violations
from nestmart.operators.flatten import flatten_object, flatten_path
from nestmart.operators.gaps import adjacent_row_gaps, distinct_value_gaps
from nestmart.operators.joins import join_keep_unused, lookup, outer_join_all
from nestmart.operators.latest import latest_by_key, upsert_latest
from nestmart.operators.pivot import pivot_by_dimension
from nestmart.operators.sequence import last_marked, number_rows, previous_row, previous_within, walk_chains
from nestmart.workspace import checkpoint_dir


def test_last_numeric_id_and_resource(spark):
    urls = [
        ("https://x.test/api/v2/creature/133/", 133, "creature", False),
        ("https://x.test/api/v2/creature/133", 133, "creature", False),
        ("https://x.test/api/v2/creature/?offset=0&limit=200", None, "creature", True),
        ("https://x.test/api/v2/generation/", None, "generation", True),
        ("https://x.test/api/v2/move/abc/", None, "move", False),
        ("https://x.test/api/v2/type/99999999999999999999/", None, "type", False),
    ]
    df = spark.createDataFrame([(u,) for u, *_ in urls], "url string")
    got = df.select(last_numeric_id("url"), resource_of("url"), is_listing_url("url")).collect()
    assert [tuple(r) for r in got] == [(i, r, k) for _, i, r, k in urls]


def test_lenient_json(spark):
    bodies = [
        ('{"name": "a"}', True),
        ("{'name': 'b', 'x': true}", True),
        ("{'name': \"it's\"}", True),
        ("None", False),
        ('{"name": "c", "id"', False),
        ("<html></html>", False),
        ('[{"name": "d"}]', False),
        ('{"name": 5, "stats": {"odd": 1}}', True),
        ('{"name": "e"} and more', False),
        ('{"name": "e"}{"name": "f"}', False),
        ('{"name": "e"},{"name": "f"}', False),
        ('{"name": "e"}]', False),
        ('{"name": "e"},{}]', False),
        ('{"name": "e"},{}] and more', False),
        (None, False),
    ]
    df = spark.createDataFrame(bodies, "body string, ok boolean")
    parsed = df.withColumn("p", parse_lenient("body", "struct<name: string, stats: array<struct<v: string>>>"))
    got = parsed.select(F.col("p").isNotNull(), is_json_object("body"), "ok").collect()
    for a, b, want in got:
        assert a == want and b == want


def test_csv_line_quotes_only_when_needed(spark):
    df = spark.createDataFrame([("plain", 1), ('say "hi"', None), ("a,b", 3), (" sp ", 4), (None, 5)], "n string, v int")
    got = [r[0] for r in df.select(csv_line(F.col("n"), F.col("v"))).collect()]
    assert got == ["plain,1", '"say ""hi""",', '"a,b",3', " sp ,4", ",5"]


def test_latest_by_key_ignores_copies_and_order(spark):
    rows = [(1, 10, "a", 1, "x"), (1, 10, "a", 1, "x"), (1, 10, "b", 1, "y"), (2, 5, "a", 2, "z"), (1, 9, "z", 9, "w")]
    df = spark.createDataFrame(rows, "k int, t int, f string, n int, v string")
    got = {r.k: r.v for r in latest_by_key(df, "k", ["t", "f", "n"]).collect()}
    assert got == {1: "y", 2: "z"}
    older = spark.createDataFrame([(1, 1, "a", 1, "old"), (3, 1, "a", 1, "new")], df.schema)
    merged = {r.k: r.v for r in upsert_latest(latest_by_key(df, "k", ["t", "f", "n"]), older, "k", ["t", "f", "n"]).collect()}
    assert merged == {1: "y", 2: "z", 3: "new"}


def _groups(spark, counts):
    return spark.createDataFrame([(i, f"n{i % 5}" if i % 7 else None, c) for i, c in enumerate(counts)],
                                 "gid int, name string, cnt long")


def test_distinct_value_gaps_equal_dense_rank_neighbours(spark):
    rnd = random.Random(3)
    counts = [rnd.choice([0, 0, 1, 2, 5, 5, 9, 40]) for _ in range(60)]
    g = _groups(spark, counts)
    got = {(r.gid, r.next_diff, r.prev_diff) for r in distinct_value_gaps(g, "cnt").collect()}
    values = sorted(set(counts))
    want = set()
    for i, c in enumerate(counts):
        k = values.index(c)
        nxt = values[k + 1] - c if k + 1 < len(values) else None
        prv = c - values[k - 1] if k > 0 else None
        want.add((i, nxt, prv))
    assert got == want


def test_adjacent_row_gaps_equal_a_global_window(spark):
    rnd = random.Random(5)
    counts = [rnd.choice([0, 1, 1, 2, 3, 3, 3, 8]) for _ in range(80)]
    g = _groups(spark, counts)
    tie = [F.col("name").isNull(), F.coalesce("name", F.lit("")), F.col("gid")]
    got = {(r.gid, r.next_diff, r.prev_diff) for r in adjacent_row_gaps(g, "cnt", tie).collect()}
    w = Window.orderBy(F.desc("cnt"), F.asc_nulls_last("name"), "gid")
    brute = g.select("gid", (F.lag("cnt").over(w) - F.col("cnt")).alias("n"), (F.col("cnt") - F.lead("cnt").over(w)).alias("p"))
    assert got == {tuple(r) for r in brute.collect()}


def test_previous_within_equals_lag(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([1, 1, 1, 1, 2, 3]), rnd.randrange(0, 500), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = previous_within(df, "k", ["t", "v"], "v", F.floor(F.col("t") / 50), out="prev")
    w = Window.partitionBy("k").orderBy("t", "v")
    want = df.withColumn("prev", F.lag("v").over(w))
    assert {tuple(r) for r in got.select("k", "t", "v", "prev").collect()} == {tuple(r) for r in want.collect()}


def test_previous_row_splits_a_key_that_has_most_rows(spark):
    """Nearly all rows have one key and the same time."""
    checkpoint_dir(spark)
    df = spark.range(4000).select((F.col("id") % 50 == 0).cast("int").alias("k"), F.lit(5).alias("t"), (F.col("id") * 7919 % 4000).alias("v"))
    got = previous_row(df, "k", ["t", "v"], "v", out="prev")
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t", "v")))
    assert oracle.rows_of_df(got) == oracle.rows_of_df(want)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = previous_row(df, "k", ["t", "v"], "v", out="prev").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(t["count"] for t in tasks) < 0.6 * 4000
    assert previous_row(df.limit(0), "k", ["t", "v"], "v").count() == 0


def test_number_rows_is_a_global_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("x")).repartition(7)
    got = number_rows(df, [F.col("x")]).collect()
    assert sorted((r.row_no, r.x) for r in got) == [(i + 1, i) for i in range(500)]


def test_walk_chains(spark):
    pages = [
        ("d1", "p1", "p2", None), ("d1", "p2", "p3", "p1"), ("d1", "p3", None, "p2"),
        ("d1", "q2", "q3", "q1"), ("d1", "q3", None, "q2"),  # q1 was never fetched
        ("d2", "p1", "p9", None),  # the next page was never fetched
    ]
    df = spark.createDataFrame(pages, "day string, page string, nxt string, prev string")
    got = {(r.day, r.page): (r.chain_start, r.position)
           for r in walk_chains(df, ["day"], "page", "nxt", F.col("prev").isNull()).collect()}
    assert got == {
        ("d1", "p1"): ("p1", 1), ("d1", "p2"): ("p1", 2), ("d1", "p3"): ("p1", 3),
        ("d1", "q2"): (None, None), ("d1", "q3"): (None, None), ("d2", "p1"): ("p1", 1),
    }


def test_walk_chains_long_chain(spark):
    n = 300
    df = spark.createDataFrame([("d", f"p{i}", f"p{i + 1}" if i + 1 < n else None, None if i == 0 else f"p{i - 1}")
                                for i in range(n)], "day string, page string, nxt string, prev string")
    got = {r.page: r.position for r in walk_chains(df, ["day"], "page", "nxt", F.col("prev").isNull()).collect()}
    assert got == {f"p{i}": i + 1 for i in range(n)}


def test_approx_distinct_exact_when_small(spark):
    rows = [(g, v) for g, size in ((1, 3), (2, 99), (3, 5000)) for v in range(size)] + [(1, 0), (2, None)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.estimate for r in approx_distinct_per_group(df, ["g"], "v", exact_below=100).collect()}
    assert got[1] == 3.0 and got[2] == 99.0
    assert abs(got[3] - 5000) <= 0.05 * 5000


def test_pivot_by_dimension_keeps_unused_members(spark):
    facts = spark.createDataFrame([("red", 1, 10), ("red", 1, 11), ("blue", 2, 12)], "cat string, era int, e int")
    dim = spark.createDataFrame([(2, "two"), (1, "one"), (3, "three")], "era int, name string")
    out = pivot_by_dimension(facts, "cat", "era", "e", dim, "era", "name")
    assert out.columns == ["cat", "one", "two", "three"]
    assert sorted(tuple(r) for r in out.collect()) == [("blue", 0, 1, 0), ("red", 2, 0, 0)]


def test_key_violations(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d"), (3, "e"), (3, "e")],
                                "k long, n string")
    got = {(r.key_value, r.occurrences, r.distinct_names) for r in key_violations(dim, "k", "n", "x").collect()}
    assert got == {(1, 2, 2), (None, 2, 1), (3, 2, 1)}


def test_last_marked_equals_a_window_over_the_whole_key(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "a", "a", "b"]), i, rnd.choice([None, None, None, i])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, n int, m int")
    got = last_marked(df, "k", ["n"], F.col("m"), F.floor(F.col("n") / 17), out="last")
    w = Window.partitionBy("k").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("last", F.last("m", ignorenulls=True).over(w))
    assert {tuple(r) for r in got.select("k", "n", "m", "last").collect()} == {tuple(r) for r in want.collect()}


def test_walk_chains_stops_on_a_cycle(spark):
    pages = [("d", "a", "b", None), ("d", "b", None, "a"), ("d", "x", "y", "z"), ("d", "y", "x", "x")]
    df = spark.createDataFrame(pages, "day string, page string, nxt string, prev string")
    got = {r.page: (r.chain_start, r.position) for r in walk_chains(df, ["day"], "page", "nxt", F.col("prev").isNull()).collect()}
    assert got == {"a": ("a", 1), "b": ("a", 2), "x": (None, None), "y": (None, None)}


def test_flatten_and_join_shapes(spark):
    docs = spark.createDataFrame([({"7": "a", "10": "b"},)], "m map<string,string>")
    assert sorted(tuple(r) for r in flatten_object(docs, "m", "k", "v").collect()) == [("10", "b"), ("7", "a")]
    nested = spark.createDataFrame([(1, [[1, 2], []]), (2, [])], "e int, h array<array<int>>")
    rows = flatten_path(nested, ["e"], [("h", "x"), ("x", "y")]).select("e", "y").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1), (1, 2)]
    pairs = spark.createDataFrame([(1, 10), (2, 99)], "e int, k int")
    dim = spark.createDataFrame([(10, "ten"), (20, "twenty")], "id int, name string")
    full = {(r.e, r.id) for r in join_keep_unused(pairs, dim, "k", "id").collect()}
    assert full == {(1, 10), (2, None), (None, 20)}
    named = {r.e: r.name for r in lookup(pairs.withColumnRenamed("k", "id"), dim, "id", ["name"]).collect()}
    assert named == {1: "ten", 2: None}
    spine = spark.createDataFrame([(1,), (2,), (None,)], "e int")
    a = spark.createDataFrame([(1, "x"), (1, "y")], "e int, a string")
    b = spark.createDataFrame([(1, 5), (2, 6)], "e int, b int")
    got = sorted((tuple(r) for r in outer_join_all(spine, "e", [a, b]).collect()), key=repr)
    assert got == sorted([(1, "x", 5), (1, "y", 5), (2, None, 6), (None, None, None)], key=repr)


def test_lenient_json_keeps_the_other_fields_of_an_odd_body(spark):
    df = spark.createDataFrame([('{"name": "a", "stats": 7}',)], "body string")
    parsed = df.select(parse_lenient("body", "struct<name: string, stats: array<struct<v: string>>>").alias("p")).first().p
    assert parsed.name == "a" and parsed.stats is None


def test_walk_chains_where_two_pages_name_the_same_next_page(spark):
    pages = [("d", "a", "m", "lost"), ("d", "b", "m", None), ("d", "m", "n", "b"), ("d", "n", None, "m")]
    df = spark.createDataFrame(pages, "day string, page string, nxt string, prev string")
    got = {r.page: (r.chain_start, r.position) for r in walk_chains(df, ["day"], "page", "nxt", F.col("prev").isNull()).collect()}
    assert got == {"a": (None, None), "b": ("b", 1), "m": ("b", 2), "n": ("b", 3)}


def test_pivot_by_dimension_with_a_null_member_and_equal_names(spark):
    facts = spark.createDataFrame([("red", 1, 10), ("red", 2, 11), ("red", None, 12)], "cat string, era int, e int")
    dim = spark.createDataFrame([(2, "same"), (1, "same"), (None, "none")], "era int, name string")
    out = pivot_by_dimension(facts, "cat", "era", "e", dim, "era", "name")
    assert out.columns == ["cat", "same (1)", "same (2)"]
    assert [tuple(r) for r in out.collect()] == [("red", 1, 1)]
