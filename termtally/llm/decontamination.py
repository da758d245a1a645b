"""Benchmark decontamination with spaced seeds.

A mask names word places that must agree while those between are ignored, so a
seed survives a changed word that it skips.  Seeds of all places in the texts
are joined to the seeds of the benchmark.  Around a hit the words of the text
and of the item are compared one by one: an item counts as leaked where a
stretch of it stands in the text with at most one word in five replaced.

A short item is compared whole, from its first word: masks that share out its
words find it in spite of the words that may differ, and one of fewer than eight
words must stand in the text unchanged.

The benchmark is searched in blocks of bounded size, broadcast one after another,
so texts are neither shuffled nor paired with each other.  A hit carries only the
words of its text that lie opposite the item, however long the text is.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm.native_words import folded_words, phrase_hash
from termtally.session import new_work_dir

#: Words that a leaked stretch has at least (all of a shorter item), and the
#: share of them that must agree.
STRETCH, AGREEMENT = 13, 0.8
#: Items of fewer words than this allow no other word.
INEXACT = 8
#: Word places that a seed compares.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 4, 7))
#: Words of the benchmark in one broadcast block.
BLOCK_WORDS = 500_000


def short_masks(size: int) -> tuple[tuple[int, ...], ...]:
    """Masks for an item of ``size`` words, fewer than ``STRETCH``.  They share no
    place and are one more than the words that may differ, so one of them always fits."""
    spare = 0 if size < INEXACT else size - math.ceil(size * AGREEMENT)
    return tuple(tuple(range(first, size, spare + 1)) for first in range(spare + 1))


def _leaks_of(lines: DataFrame, items: DataFrame, masks: list[tuple[int, tuple[int, ...]]]) -> DataFrame:
    opposite, start, item, place = F.col("opposite"), F.col("start"), F.col("item_words"), F.col("place")

    def fits(size: int, mask: tuple[int, ...]) -> Column:
        if size < STRETCH:
            return (F.size(item) == size) & (place == 0)
        return (F.size(item) >= STRETCH) & (F.size(item) > place + mask[-1])

    seeds = (items.select("item_id", F.posexplode("item_words").alias("place", "_"), "item_words")
             .select("item_id", "place", F.size(item).alias("item_size"), F.posexplode(F.array(*[
                 F.when(fits(size, mask), phrase_hash(item, place, mask)) for size, mask in masks])
             ).alias("mask", "seed")).where("seed IS NOT NULL"))
    # All hits of a text are in memory at once, so they must not hold the text itself.
    hits = (lines.join(F.broadcast(seeds), ["mask", "seed"])
            .withColumn("start", F.col("at") - place)
            .select("doc_id", "item_id", "place", "start",
                    F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("item_size")).alias("opposite"))
            .join(F.broadcast(items), "item_id"))

    def same(i: Column) -> Column:
        """Whether the text has the item's word ``i`` at its place."""
        return F.coalesce(F.get(opposite, i + F.least(start, F.lit(0))) == F.get(item, i), F.lit(False))

    # In a run of hits on one alignment the first speaks for all; short items have none before their first word.
    before = reduce(lambda a, b: a & b, [same(place + o) for o in sorted({o - 1 for mask in MASKS for o in mask})])
    agree = F.transform(item, lambda _, i: same(i).cast("int"))
    length = F.least(F.size(item), F.lit(STRETCH))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size(item) - length + 1),
        lambda i: F.aggregate(F.slice("agree", i, length), F.lit(0), lambda a, b: a + b)))
    return (hits.where(~before).withColumn("agree", agree).where(best >= F.when(length < INEXACT, length).otherwise(F.ceil(length * AGREEMENT)))
            .select("doc_id", "item_id", "start", F.size(item).alias("item_size"),
                    F.aggregate("agree", F.lit(0), lambda a, b: a + b).alias("n_same")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark items (item_id, text) that stand in ``docs`` (doc_id, text).

    Returns one row for each document and item it holds: start, the word at
    which the item would begin (negative if its beginning is missing), n_same,
    the words that agree, and share, the same by the item's length.  Of several
    places the one with most agreement counts, then the first.

    Null and empty texts hold nothing, and an item without an id or a word is never
    found.  An item of fewer than eight words must stand in the text unchanged; of
    a few common words that says little, which callers can tell by n_same.  Rows of
    one doc_id count as one document."""
    items = benchmark.select("item_id", folded_words(F.col("text")).alias("item_words")).where(
        F.col("item_id").isNotNull() & (F.size("item_words") > 0))
    total, sizes = items.agg(F.sum(F.size("item_words")),
                             F.collect_set(F.least(F.size("item_words"), F.lit(STRETCH)))).first()
    total = total or 0
    masks = [(size, mask) for size in sorted(sizes or [STRETCH])
             for mask in (MASKS if size == STRETCH else short_masks(size))]
    blocks = total // block_words + 1
    words, at = F.col("words"), F.col("at")
    lines = (docs.select("doc_id", folded_words(F.col("text")).alias("words"))
             .select("doc_id", "words", F.posexplode("words").alias("at", "_"))
             .select("doc_id", "words", "at",
                     F.posexplode(F.array(*[phrase_hash(words, at, mask) for _, mask in masks])).alias("mask", "seed")))
    found = [_leaks_of(lines, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), masks)
             for block in range(blocks)]
    if blocks > 1:
        # In one query the broadcasts of all blocks would be held together.
        spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "leaks")
        for block, leaks in enumerate(found):
            leaks.write.parquet(f"{work}/{block}")
        found = [spark.read.schema(leaks.schema).parquet(f"{work}/{block}") for block, leaks in enumerate(found)]
    return (reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("n_same", (-F.col("start")).alias("last"), "item_size")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.last")).cast("long").alias("start"),
                    F.col("best.n_same").cast("long").alias("n_same"),
                    (F.col("best.n_same") / F.col("best.item_size")).alias("share")))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, by ``find_leaks``."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
