"""The corpus pipeline on small made-up documents: what each stage rejects, and what must stay."""

import random

import pytest

import corpus_pipeline

WORDS = random.Random(1).choices([f"w{i}" for i in range(5000)], k=6000)
PASSAGE = "a train leaves the town at noon and another one an hour later"
# Made up for the test; the rows without an id and the repeated row are odd on purpose.
ROWS = [(1, "Plain text about gardens"), (2, "plain TEXT about gardens"), (3, " ".join(WORDS)),
        (4, " ".join(WORDS[:-1]) + " other"), (5, "We met. You are an idiot."), (6, f"Question: {PASSAGE}, is it late?"),
        (7, None), (8, ""), (9, "Bridges cross the river in three places"), (9, "Bridges cross the river in three places"),
        (None, "A page that has no number"), (None, "You idiot!"), (10, "Lakes" + " " * 1_200_000 + "freeze over")]
REJECTED = {"toxicity": [5, None], "exact copies": [1, 7, 9], "near copies": [4], "benchmark passages": [6]}


@pytest.fixture()
def folder(spark, scratch):
    tables = {
        "documents": ([(i, text, "x", True) for i, text in ROWS], "doc_id long, text string, id string, kept boolean"),
        "labels": ([(1, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, PASSAGE), (2, None)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


def test_each_stage_rejects_its_documents_and_no_others(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = ids(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        for i in REJECTED[name]:
            left.remove(i)
        assert (name, docs.columns, ids(docs)) == (name, columns, left)
    pieces = corpus_pipeline.run(spark, folder)
    assert sorted({r.doc_id for r in pieces.collect()}, key=str) == left


def test_missing_and_shared_ids(spark, folder):
    # Made-up rows: one id for different texts, and copies, near copies and a benchmark passage without ids.
    clean, near = "Roses and lilies grow by the wall", " ".join(WORDS[:-1]) + " other"
    rows = [(1, clean), (1, f"Question: {PASSAGE}"), (None, "Old mills"), (None, "OLD mills"), (None, "Old mills"),
            (None, " ".join(WORDS)), (None, near), (None, f"Answer: {PASSAGE}"), (2, "Boats"), (2, "Tall ships"), (3, "boats")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, folder)
    left = sorted((str(r.doc_id), r.text.lower()[:9]) for r in docs.collect())
    assert left == sorted([("1", "roses and"), ("2", "tall ship"), ("3", "boats"), ("None", "old mills"),
                           ("None", " ".join(WORDS)[:9])])


def test_empty_documents(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).collect() == []
