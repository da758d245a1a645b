"""What each stage of the corpus pipeline keeps, on texts made up for the test."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

WORDS = [f"w{i}" for i in range(3000)]


def text_of(seed, size=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


SCHEMA = ("doc_id long, text string, n_chars long, toxicity string, n_words int, n_removed int, kept_text string, "
          "_id int, n_tokens int, exact string, token_ids int, `a.b` int, others string, _spans int, component int")


def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), "kept", *[7] * 2, "own", 7, 7, "own", *[7] * 2, "own", 7, 7)
                                  for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    # "grumbol" stands for an insult.
    rows = [(i, text_of(i) + (" you grumbol grumbols grumbol" if i % 3 == 0 else "")) for i in range(90)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    (spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
     .write.parquet(f"{path}/labels.parquet"))
    (spark.createDataFrame([(1, text_of(1000, 20)), (2, "w1 w2")], "item_id long, text string")
     .write.parquet(f"{path}/benchmark.parquet"))
    return path


def staged(spark, folder, stage, rows):
    docs = documents(spark, rows)
    result = stage(spark, docs, folder)
    assert result.columns[:2] == ["doc_id", "text"]
    if stage is not pipeline.encode:
        assert result.schema.names == docs.schema.names
    found = result.collect()
    assert all((r["toxicity"], r["n_words"], r["_id"], r["a.b"], r["others"]) == ("kept", 7, 7, 7, "own") for r in found)
    assert stage(spark, docs.where("false"), folder).count() == 0
    return sorted(((r.doc_id, r.text) for r in found), key=str), found


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.schema.names == docs.schema.names
    assert {r.doc_id for r in kept.collect()} == {i for i in range(90) if i % 3}


def test_one_of_each_group_stays(spark, folder):
    rows = [(1, text_of(1)), (2, text_of(1)), (3, text_of(3)), (None, text_of(1)), (4, None), (5, "")]
    assert staged(spark, folder, pipeline.drop_near_duplicates, rows)[0] == sorted(
        [rows[0], *rows[2:]], key=str)


def test_passages_of_earlier_documents_are_cut(spark, folder):
    rows = [(1, text_of(1)), (2, "own  words " + text_of(1)), (3, "two  spaces"), (None, text_of(1)), (4, None)]
    found, whole = staged(spark, folder, pipeline.cut_repeated_passages, rows)
    assert found == sorted([rows[0], (2, "own words"), *rows[2:]], key=str)
    assert {r.doc_id: r.n_chars for r in whole}[2] == len("own words")


def test_benchmark_items_go(spark, folder):
    rows = [(1, text_of(1) + " " + text_of(1000, 20)), (2, text_of(2)), (3, "so w1 w2 it is"), (None, text_of(4)), (4, None)]
    assert staged(spark, folder, pipeline.drop_benchmark_leaks, rows)[0] == sorted(rows[1:], key=str)


def test_all_documents_are_encoded(spark, folder):
    rows = [(1, text_of(1)), (None, "é"), (4, None), (5, "")]
    found, whole = staged(spark, folder, pipeline.encode, rows)
    assert found == sorted(rows, key=str) and all(r.exact for r in whole)
    assert {r.doc_id: r.n_tokens > 0 for r in whole} == {1: True, None: True, 4: False, 5: False}
