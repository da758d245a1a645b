"""Language of a text by rank-order profiles of letter n-grams.

A profile lists the most frequent runs of one to three bytes of a language's
letters, in order of frequency.  A text gets a profile of its own, and the
language whose profile is the least out of place wins: each run of the text
adds how far its rank lies from its rank in the language, or the length of the
profile where the language lacks it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.llm.words import add_columns, in_small_batches, letters_of, slices

PROFILE = 300
UNDETERMINED = "und"


def _counts(column: pa.Array, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups, n-grams in them, and their numbers.  ``group`` is the group of
    each text, or negative to leave it out."""
    data, offsets = letters_of(column)
    doc = np.repeat(np.arange(len(column)), np.diff(offsets))
    own, wide, keys = group[doc].astype(np.int64) << 25, data.astype(np.int64), []
    for size in (1, 2, 3):
        n = max(0, len(data) - size + 1)
        gram = np.ones(n, np.int64)
        for i in range(size):
            gram = gram << 8 | wide[i:i + n]
        keys.append((own[:n] | gram)[(doc[:n] == doc[size - 1:]) & (own[:n] >= 0)])
    keys = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    keys, number = keys[first], np.diff(np.append(first, len(keys)))
    plain = (keys & ((1 << 25) - 1)) != (1 << 8 | 32)
    return keys[plain] >> 25, keys[plain] & ((1 << 25) - 1), number[plain]


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, most frequent
    first, from the text and lang of ``docs``.  Rows without lang or text teach
    nothing.  Equally frequent n-grams go by their bytes."""
    def count(batches):
        for batch, column in slices(batches):
            langs = batch.column("lang").dictionary_encode()
            group, gram, n = _counts(column, langs.indices.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(group)), pa.array(gram), pa.array(n)],
                names=["lang", "gram", "n"])

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    total = (known.transform(in_small_batches).mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = total.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.select("lang", "rank", "gram").toArrow().to_pylist(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def _place(column: pa.Array, profiles: dict[str, list[int]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest profile of each text and its share of the largest distance."""
    doc, gram, n = _counts(column, np.arange(len(column)))
    order = np.lexsort((gram, -n, doc))
    doc, gram = doc[order], gram[order]
    rank = np.arange(len(doc)) - np.searchsorted(doc, np.arange(len(column)))[doc]
    doc, gram, rank = doc[rank < size], gram[rank < size], rank[rank < size]
    most = np.maximum(size * np.bincount(doc, minlength=len(column)), 1)
    far = []
    for profile in profiles.values():
        by_gram = np.argsort(profile)
        known = np.append(np.array(profile)[by_gram], 1 << 26)
        at = np.searchsorted(known, gram)
        there = np.append(by_gram, 0)[at]
        far.append(np.bincount(doc, np.where(known[at] == gram, np.abs(there - rank), size), len(column)))
    return np.argmin(far, axis=0), np.min(far, axis=0) / most


def with_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """``docs`` with columns language and language_score, the share of the
    largest possible distance that the text stays below.

    Texts that are null or hold no letter, and all texts if there are no
    profiles, are ``und`` with score 0.  Of equally near languages the first by
    name wins.  Columns of these names in ``docs`` are replaced."""
    names = list(profiles)

    def place(column):
        if not names:
            return [[UNDETERMINED] * len(column), np.zeros(len(column))]
        nearest, distance = _place(column, profiles, size)
        return [[names[i] for i in nearest], np.clip(1 - distance, 0, 1)]

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (add_columns(docs, "language string, language_score double", place)
            .withColumn("language", F.when(lettered, F.col("language")).otherwise(UNDETERMINED))
            .withColumn("language_score", F.when(lettered, F.col("language_score")).otherwise(0.0)))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    Returns doc_id, held_out (true where lang was not used), lang_pred and
    score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"))
