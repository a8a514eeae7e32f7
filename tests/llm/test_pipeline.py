from __future__ import annotations

from corpus_pipeline import STAGES, one_of_each, run
from nestmart.llm.contamination import remove_contamination
from nestmart.llm.quality import apply_quality_rules

#: Columns named like those that stages add.
CLASHING = ["_id", "id_", "_key", "key_", "text_key_", "positions_", "hits_", "_name", "name_", "line", "bucket"]


def test_one_row_of_each_group_whatever_the_ids(spark):
    """Texts and ids are made up: rows repeated whole, copies without an id, an id with two texts."""
    text = lambda name: " ".join(f"{name}{k}" for k in range(30))
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (2, text("c")), (3, text("c")), (3, text("d")), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.doc_id) for r in kept.collect()) == [
        ("", 4), ("", 4), (text("a"), 1), (text("b"), None), (text("c"), 2), (text("d"), 3),
    ]


def corpus(spark, folder: str, rows: list[tuple], benchmark: list[tuple]) -> str:
    extra = ", ".join(f"{name} string" for name in CLASHING)
    documents = spark.createDataFrame([(*row, *CLASHING) for row in rows], f"doc_id long, text string, source string, {extra}")
    documents.repartition(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_has_its_effect_whatever_other_columns_are_called(spark, scratch):
    """Texts are made up: a short one, a copy, a shared line, a benchmark passage and plain ones."""
    words = lambda name, n=60: " ".join(f"{name}{k}" for k in range(n))
    shared = "this line stands on every site"
    rows = [(k, f"{shared}\n{words(f'own{k}_')}", f"s{k}") for k in range(12)]
    rows += [(20, "too short", "s1"), (21, words("copied"), "s2"), (22, words("copied"), "s3"), (23, f"{words('x')} {words('asked', 13)}", "s4"), (24, None, None)]
    folder = corpus(spark, scratch, rows, [(1, words("asked", 13))])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "source", *CLASHING]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    everything = set(range(12)) | {21, 22, 23}
    assert [set(k) for k in kept] == [everything, everything, everything - {22}, everything - {22, 23}]
    assert [k for k, text in kept[1].items() if shared in text] == [0]
    assert {r.doc_id for r in run(spark, folder).collect()} == everything - {22, 23}
    whole = spark.read.parquet(f"{folder}/documents.parquet")
    cut = remove_contamination(whole, spark.read.parquet(f"{folder}/benchmark.parquet"), spans=True)
    assert cut.columns == whole.columns and {r.text.strip() for r in cut.where("doc_id = 23").collect()} == {words("x")}
    assert apply_quality_rules(whole, remove_lines=True).columns == whole.columns


def test_an_empty_corpus_packs_into_nothing(spark, scratch):
    assert run(spark, corpus(spark, scratch, [], [])).count() == 0
