"""Linked documents equal those found by comparing all pairs."""

import random

import numpy as np
import pytest

from termtally.llm import set_join


def _set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)}


def _expected(rows):
    sets = [_set(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if label[i] != label[j] and a and 85 * max(len(a), len(b)) <= 100 * min(len(a), len(b)) \
                    and 100 * len(a & b) >= 85 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {}
    for (doc_id, _), x in zip(rows, label):
        smallest[x] = min(doc_id, smallest.get(x, doc_id))
    return sorted((doc_id, len(s), smallest[x]) for (doc_id, _), s, x in zip(rows, sets, label))


def _got(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_all_pairs(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert _got(set_join.link_documents(spark, f"{data_root}/{folder}")) == _expected(rows)


def test_chains_of_edits_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK", 7)
    pick = random.Random(3)
    word = lambda: f"w{pick.randrange(5_000)}"
    texts = ["", None, " \n", "A b", "a B", "a b c", "a b c d", "A\tb c d", "a a a a a a", "a a a a", "x" * 3_000]
    for _ in range(8):
        # Each copy changes a word of the one before, so that the ends of a chain share little.
        words = [word() for _ in range(pick.randint(20, 90))]
        for _ in range(30):
            words[pick.randrange(len(words))] = word()
            texts.append(" ".join(words))
    pick.shuffle(texts)
    rows = [(1_000 - i, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = _got(set_join.linked_documents(docs.repartition(5)))
    assert got == _expected(rows)
    assert len({component for _, _, component in got}) < len(got) - 100


def test_no_documents(spark):
    assert set_join.linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hubs_are_not_compared_again(spark, monkeypatch):
    made, calls = set_join._with_partner, spark.sparkContext.accumulator(0)

    def watched(percent):
        find = made(percent)

        def counted(queries, rows):
            calls.add(1)
            return find(queries, rows)
        return counted

    monkeypatch.setattr(set_join, "_with_partner", watched)
    words = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    # Two documents of a pair share 50 of 64 shingles, enough to meet but not for a link.
    rows = [(2 * i + side, words(1_000 * i + 7 * side, 1_000 * i + 60 + 7 * side)) for i in range(20) for side in (0, 1)]
    assert _got(set_join.linked_documents(spark.createDataFrame(rows, "doc_id long, text string"))) == _expected(rows)
    assert calls.value == 0


def test_long_sets_are_told_apart_without_their_items(spark):
    pick = np.random.default_rng(5)
    some = lambda n: pick.integers(0, 1 << 63, n).astype(np.uint64)
    long = some(9_000)
    # The second and third are near the first; the last two only share a third with it, or nothing.
    made = [long, np.append(long[:8_400], some(500)), long[:8_100], np.append(long[:4_500], some(4_500)), some(8_500)]
    sets = spark.createDataFrame([(i, len(items), bytearray(set_join._parity(items).tobytes())) for i, items in enumerate(made)],
                                 "id long, n long, parity binary")
    pairs = spark.createDataFrame([(0, i) for i in range(1, 5)], "a long, b long")
    assert _got(set_join._possible(pairs, sets, 85)) == [(0, 1), (0, 2)]
