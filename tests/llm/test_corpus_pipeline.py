"""Stages of the corpus pipeline on small rows made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_different_texts_of_one_id_are_kept(spark):
    one, two, three = (" ".join(f"{w}{k}" for k in range(60)) for w in ("a", "b", "c"))
    rows = [(3, one), (5, one + " more"), (5, two), (7, two), (8, three), (8, three), (8, None), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (5, two), (8, three), (8, None), (None, one)], key=str)


def test_short_benchmark_items_reject_no_document(spark, scratch_dir):
    passage = " ".join(f"w{k}" for k in range(10))
    spark.createDataFrame([(1, "New York"), (2, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "She moved to New York."), (2, f"so {passage} it is")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, scratch_dir).collect()] == [1]


#: Columns that operators of the stages use for results of their own.
CLASHES = ["score", "kept", "removed", "items", "n_words", "hit_spans"]


def _prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: plain, toxic, near copies, with a shared passage, with a benchmark passage, and odd ones."""
    rng, folder = random.Random(1), str(tmp_path_factory.mktemp("tables"))
    plain = [_prose(rng, 60) for _ in range(40)]
    toxic = [_prose(rng, 40) + " nasty vile nasty" for _ in range(40)]
    passage, leaked = _prose(rng, 30), _prose(rng, 12)
    shared = [f"{_prose(rng, 30)} \ufffd {_prose(rng, 30)} {passage}é {_prose(rng, 60)}" for _ in range(2)]
    texts = plain + toxic + [plain[3] + " more", shared[0], shared[1], f"{_prose(rng, 20)} {leaked} x", None, ""]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)] + [(None, _prose(rng, 50), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(40 <= i < 80)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leaked), (2, "yes")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def test_stages_keep_clean_documents_and_foreign_columns(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.lit("own") for c in CLASHES})
    expected = {r[0]: r[1] for r in rows}
    gone = {"toxicity": range(40, 80), "near_duplicates": [80], "repeated_passages": [85, 84], "decontamination": [83]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        found = {r.doc_id: r for r in docs.collect()}
        for doc_id in gone[name]:
            expected.pop(doc_id, None)
        if name == "repeated_passages":
            assert {i for i, r in found.items() if r.text != expected.get(i)} <= {82, 84, 85}
            assert len(found[82].text) < len(rows[82][1]) - 150 and "\ufffd" in found[82].text and found[82].n_chars == len(found[82].text)
        assert set(found) | {84, 85} == set(expected) | {84, 85}, name
        assert all(r[c] == "own" for r in found.values() for c in CLASHES)
        empty = stage(spark, docs.limit(0), folder)
        assert empty.columns == docs.columns and empty.count() == 0


def test_run_packs_what_is_left(spark, tables):
    folder, _ = tables
    pieces = corpus_pipeline.run(spark, folder)
    packed = {r.doc_id for r in pieces.collect()}
    assert set(range(40)) | {None, 81, 82} <= packed and not packed & {*range(40, 81), 83}
    assert os.path.isdir(folder) and {"sequence_id", "offset", "length"} <= set(pieces.columns)
