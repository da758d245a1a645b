"""Passages, near duplicates, fingerprints, licenses and benchmark leaks."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AccumulatorParam
from pyspark.sql import functions as F

from termtally.llm import decontamination, fingerprints, licenses, near_duplicates, substring_dedup
from termtally.llm.native_words import folded_words
from termtally.llm.words import phrase_hashes, word_hashes, words_of

WORDS = [f"w{i}" for i in range(4000)]


class Sizes(AccumulatorParam):
    def zero(self, value):
        return []

    def addInPlace(self, a, b):
        return a + b


def text_of(seed, size):
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


def brute_force_removal(rows, window):
    first, result = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, covered = (text or "").split(), set()
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i:i + window]), doc_id) < doc_id:
                covered.update(range(i, i + window))
        result[doc_id] = (len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered))
    return result


def test_repeated_passages_equal_brute_force(spark):
    shared, brief = text_of(1, 60), text_of(2, 13)
    rows = [(5, shared), (3, text_of(3, 30) + " " + shared + " " + text_of(4, 5)), (9, shared + " " + shared), (7, None),
            (8, ""), (10, brief), (11, "x\n" + brief + "\ty"), (12, " ".join(brief.split()[:12])), (13, "a " * 50),
            (14, "a " * 50), (20, text_of(5, 20_000))]
    docs = spark.createDataFrame([(*row, "taken") for row in rows], "doc_id long, text string, n_words string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.without_repeats(docs).collect()}
    assert found == brute_force_removal(rows, substring_dedup.WINDOW)
    assert substring_dedup.without_repeats(docs.where("false")).count() == 0


def test_windows_around_a_frequent_phrase_are_spread(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWDED", 300, raising=False)
    compare, sizes = substring_dedup._compare, spark.sparkContext.accumulator([], Sizes())

    def watched(group):
        sizes.add([sum(len(x.as_py() or b"") // 8 for x in group.column("edges"))])
        return compare(group)

    monkeypatch.setattr(substring_dedup, "_compare", watched)
    words = words_of(pa.array([" ".join(WORDS)], pa.large_string()))
    hashes, at = phrase_hashes(words, word_hashes(words), substring_dedup.ANCHOR)
    phrase = " ".join(WORDS[at[hashes.argmin()]:][:substring_dedup.ANCHOR])
    rows = [(i, f"{text_of(i, 12)} {phrase} {text_of(1000 + i, 12)}") for i in range(300)]
    rows += [(300 + i, text_of(2000 + i, 3) + " " + rows[i][1]) for i in range(20)]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.without_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute_force_removal(rows, substring_dedup.WINDOW)
    assert max(sizes.value) <= 300


def edited(text, places, seed):
    words = text.split()
    for i in np.random.default_rng(seed).choice(len(words), places, replace=False):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def test_near_duplicate_classes(spark):
    original = text_of(1, 400)
    rows = [(i, edited(original, 5, i)) for i in range(40)] + [(40, original), (41, original)]
    rows += [(50, text_of(2, 300)), (51, text_of(3, 300)), (60, ""), (61, ""), (62, None), (63, None),
             (70, "two words"), (71, "two words"), (72, "two other"), (80, edited(original, 150, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    expected = {i: 0 for i in range(42)} | {i: i for i in (50, 51, 60, 62, 63, 70, 72, 80)} | {61: 60, 71: 70}
    assert found == expected
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


def test_texts_that_stay_apart_are_compared_in_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    compare, sizes = near_duplicates._links_between, spark.sparkContext.accumulator([], Sizes())

    def watched(queries, rows):
        sizes.add([max(queries.num_rows, rows.num_rows)])
        return compare(queries, rows)

    monkeypatch.setattr(near_duplicates, "_links_between", watched)
    shared, near = text_of(1, 1200), text_of(2, 40)
    rows = [(i, f"{shared} {text_of(100 + i, 40)}") for i in range(150)]
    rows += [(200 + i, f"{shared} {edited(near, 1, i)}") for i in range(3)]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i for i in range(150)} | {200: 200, 201: 200, 202: 200}
    assert sizes.value and max(sizes.value) <= 40


def test_two_texts_of_a_bucket_are_compared_once(spark, monkeypatch):
    compare, calls = near_duplicates._links_between, spark.sparkContext.accumulator(0)

    def watched(queries, rows):
        calls.add(1)
        return compare(queries, rows)

    monkeypatch.setattr(near_duplicates, "_links_between", watched)
    # The texts of a pair share about two thirds, enough to meet in a bucket but not for a link.
    pairs = [(text_of(i, 200), text_of(100 + i, 40), text_of(200 + i, 40)) for i in range(20)]
    rows = [(2 * i + side, f"{shared} {own[side]}") for i, (shared, *own) in enumerate(pairs) for side in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i for i in range(40)}
    assert calls.value == 0


def test_draws_agree_as_often_as_weighted_jaccard_says():
    random = np.random.default_rng(3)
    shingle = np.sort(random.integers(0, 2**63, 200).astype(np.uint64))
    a, b = random.random(200) * 5 + 0.1, random.random(200) * 5 + 0.1
    marks = [near_duplicates._draws(np.zeros(200, int), shingle, w, 500, 4)[1] for w in (a, b)]
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert np.mean(marks[0] == marks[1]) == pytest.approx(exact, abs=0.04)


def test_next_document_and_likeness(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 3)
    rows = [(i * i, text_of(i, 30)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    after = {r.doc_id: r.next_text for r in fingerprints.with_next(docs, ["text"]).collect()}
    down = sorted(rows, reverse=True)
    assert after == {a[0]: b[1] for a, b in zip(down, down[1:] + down[:1])}
    pairs = [("", None, 1.0, 1.0), (text_of(1, 80), text_of(1, 80), 1.0, 1.0), (text_of(1, 80), text_of(2, 80), 0.0, 0.1),
             (text_of(1, 400), edited(text_of(1, 400), 10, 1), 0.6, 1.0)]
    compared = spark.createDataFrame(pairs, "a string, b string, low double, high double")
    compared = fingerprints.with_anchors(fingerprints.with_anchors(compared, "a", "x"), "b", "y")
    for row in compared.withColumn("near", fingerprints.likeness(F.col("x"), F.col("y"))).collect():
        assert row.low <= row.near <= row.high


def test_short_passage_is_found_in_long_texts(spark):
    shared = text_of(1, 100)
    docs = spark.createDataFrame([(1, f"{text_of(2, 20_000)} {shared} {text_of(3, 20_000)}")], "doc_id long, text string")
    others = spark.createDataFrame([(2, f"{text_of(4, 30_000)} {shared} {text_of(5, 9_000)}"), (3, None)],
                                   "doc_id long, text string")
    found = fingerprints.shared_passages(docs, others).where("n_anchors > 20").collect()
    assert [(r.doc_id, r.other_id, r["shift"]) for r in found] == [(1, 2, 10_000)]
    assert 20_000 <= found[0]["first"] < 20_010 and 20_085 < found[0]["last"] < 20_100
    sketches = fingerprints.with_anchors(docs.unionByName(others), "text", "anchors").orderBy("doc_id").collect()
    assert not set(sketches[0].anchors) & set(sketches[1].anchors)


def test_next_document_with_ids_far_apart(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 10)
    ids = [-2**63, *range(100), 2**63 - 1]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    after = {r.doc_id: r.next_text for r in fingerprints.with_next(docs, ["text"]).collect()}
    assert after == {i: str(j) for i, j in zip(ids, [ids[-1], *ids[:-1]])}
    bounds = fingerprints._range_bounds(docs)
    dealt = docs.groupBy(fingerprints._range_of(F.col("doc_id"), bounds)).count().collect()
    assert len(dealt) == 10 and max(r["count"] for r in dealt) <= 20
    assert fingerprints.with_next(docs.where("false"), ["text"]).count() == 0


def test_added_character_leaves_unspaced_text_alike(spark):
    text = "".join(map(chr, np.random.default_rng(1).integers(0x4E00, 0x9FFF, 800)))
    pair = spark.createDataFrame([(text, "\u4e00" + text)], "a string, b string")
    pair = fingerprints.with_anchors(fingerprints.with_anchors(pair, "a", "x"), "b", "y")
    assert pair.select(fingerprints.likeness(F.col("x"), F.col("y"))).first()[0] > 0.9


def test_repeated_wording_is_no_notice(spark):
    notice = licenses.NOTICES["mit"].split()
    rows = [(1, "free of charge to " * 45), (2, " ".join(notice[:8]) + " x" * 50 + " " + " ".join(notice[8:16])),
            (3, "x " * 9 + " ".join(notice))]
    found = {r.doc_id: [(x.label, x.start, x.share) for x in r.found]
             for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [], 2: [], 3: [("mit", 9, 1.0)]}
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_with_equal_or_null_ids_are_scanned_apart(spark):
    rows = [(1, "mit license"), (1, "mit license"), (None, "cc by nc"), (None, "no words of that kind")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_words, len(r.found)) for r in found.collect()) == [(0, 3, 1), (0, 5, 0), (1, 2, 1), (1, 2, 1)]


def test_licenses(spark):
    notice = licenses.NOTICES["mit"]
    rows = [(1, "Under the MIT License. mit-license"), (2, "Apache License, Version 2.0 and CC BY-NC 4.0"), (3, None), (4, ""),
            (5, "mit licenses; license version 2"), (6, notice.replace("free of charge", "at no charge whatsoever")),
            (7, "x " * 5000 + "MIT LICENSE")]
    found = {r.doc_id: (r.n_words, sorted((x.label, x.start, x.phrase) for x in r.found))
             for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == (6, [("mit", 2, True), ("mit", 4, True)])
    assert found[2] == (11, [("apache-2", 0, True), ("cc-by-nc", 6, True)])
    assert found[3] == found[4] == (0, []) and found[5][1] == []
    assert [x[0] for x in found[6][1]] == ["mit"] and found[7] == (5002, [("mit", 5000, True)])


def test_benchmark_leaks(spark):
    items = [(1, text_of(1, 40)), (2, text_of(2, 15)), (3, "too short"), (4, None), (5, text_of(5, 30))]
    rows = [(1, text_of(9, 50) + " " + items[0][1].upper() + "."), (2, edited(items[1][1], 1, 2)), (3, None), (4, ""),
            (5, text_of(7, 9000)), (6, "too short"), (7, " ".join(items[0][1].split()[20:36])),
            (8, " ".join(items[4][1].split()[:9]) + " " + text_of(8, 20)), (9, items[1][1] + " " + items[4][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontamination.BLOCK_WORDS, 20):
        found = {(r.doc_id, r.item_id): r.start for r in decontamination.find_leaks(docs, benchmark, block).collect()}
        assert found == {(1, 1): 50, (2, 2): 0, (6, 3): 0, (7, 1): -20, (9, 2): 0, (9, 5): 15}
    assert decontamination.find_leaks(docs.where("false"), benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.where("false")).count() == 0


def test_long_text_full_of_benchmark_items(spark):
    # Held once for each of its 48,000 hits, this text would fill any memory.
    item = text_of(1, 60)
    found = decontamination.find_leaks(spark.createDataFrame([(1, " ".join([item] * 400))], "doc_id long, text string"),
                                       spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.start, r.n_same, r.share) for r in found.collect()] == [(1, 1, 0, 60, 1.0)]


def test_short_benchmark_items_equal_brute_force(spark):
    items = {size: text_of(100 + size, size).split() for size in range(1, 14)}
    rows, expected = [], set()
    for size, words in items.items():
        for changed in [(), *combinations(range(size), 1), *combinations(range(size), 2), *combinations(range(size), 3)]:
            text = ["x" if i in changed else word for i, word in enumerate(words)]
            rows.append((len(rows), " ".join(["before", *text, "after"])))
    for doc_id, text in rows:
        words = text.split()
        for size, item in items.items():
            agree = max((sum(a == b for a, b in zip(words[at:], item)) for at in range(len(words) - size + 1)), default=0)
            if agree >= (size if size < 8 else 0.8 * size):
                expected.add((doc_id, size))
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(size, " ".join(words)) for size, words in items.items()], "item_id long, text string"))
    whole = {(r.doc_id, r.item_id) for r in found.collect()}
    # Seeds of longer items may miss a stretch with two changed words.
    assert {x for x in whole if x[1] < 13} == {x for x in expected if x[1] < 13} and whole <= expected


def test_words_fold_ascii_only(spark):
    row = spark.createDataFrame([("ÉA b-C1\x00ß", )], "text string").select(folded_words(F.col("text")).alias("w")).first()
    assert row.w == ["Éa", "b", "c1", "ß"]
