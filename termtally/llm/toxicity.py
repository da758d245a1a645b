"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model is learned from toxic texts and one from ordinary ones, both over
letters: the chance of a letter after the three before it.  Counts of each
class are discounted, and what the discount frees is spread by backoff counts
that both classes share: in how many different contexts of three letters a
letter follows the last two of them.  So an expression that one class has
hardly seen neither convicts nor clears a text.  A text's score compares its
likelihoods under the two models in its most toxic passage, normalised by the
passage's length, so a few insults count as much in a long text as in a short one.

The models learn from at most ``TRAINING_ROWS`` labelled texts (a random
choice by hash of the id), so labels are broadcast at a bounded size and no
text is shuffled.  The likelihood ratio is turned into a probability by a
logistic curve fitted on leave-one-out scores of the same texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm.words import add_columns, in_small_batches, letters_of, slices

TRAINING_ROWS = 50_000
DISCOUNT = 0.75
#: Slots for contexts of three letters, and of two.
LONG, SHORT = 1 << 16, 1 << 14
#: A letter within its context: the low six bits tell apart a-z, the space and
#: the later bytes of a UTF-8 character.
LETTERS = 64
#: Letters of a passage.
PASSAGE = 64
#: Scores are counted in steps of this size to fit the logistic curve.
STEP = 0.01

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Model:
    """``counts[k]`` says how often class k shows a letter in a context, and
    ``shared`` in how many contexts of either class it follows a shorter one."""

    counts: np.ndarray
    shared: np.ndarray
    slope: float = 1.0
    bias: float = 0.0

    def __post_init__(self):
        by_context = self.counts.reshape(2, LONG, LETTERS)
        self.totals = by_context.sum(2)
        self.free = DISCOUNT * (by_context > 0).sum(2).astype(np.float32) + 0.5
        short = self.shared.reshape(SHORT, LETTERS) + 0.1
        self.lower = (short / short.sum(1, keepdims=True)).ravel()


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, the slot and the slot in a shorter context of each letter that
    has three before it in its text."""
    data, offsets = letters_of(column)
    doc = np.repeat(np.arange(len(column)), np.diff(offsets))
    at = np.flatnonzero(doc[3:] == doc[:-3]) + 3
    wide = data.astype(np.uint64)
    two = (wide[at - 2] << np.uint64(8)) | wide[at - 1]
    three = two | (wide[at - 3] << np.uint64(16)) | np.uint64(1 << 24)
    letter = (data[at] & (LETTERS - 1)).astype(np.int64)
    slot = lambda context, bits: ((context * _MULTIPLIER) >> np.uint64(64 - bits)).astype(np.int64)
    return doc[at], slot(three, 16) * LETTERS + letter, slot(two, 14) * LETTERS + letter


def _most_toxic(doc: np.ndarray, ratio: np.ndarray, rows: int) -> np.ndarray:
    """The highest mean of ``PASSAGE`` neighbouring ratios of each text.  A shorter
    text counts as filled up with letters that speak for neither class."""
    total, at = np.append(0, np.cumsum(ratio)), np.arange(len(doc))
    first = np.searchsorted(doc, np.arange(rows))
    best = np.zeros(rows)
    if len(doc):
        held = np.unique(doc)
        sums = total[1:] - total[np.maximum(at - PASSAGE + 1, first[doc])]
        best[held] = np.maximum.reduceat(sums, first[held])
    return best / PASSAGE


def _compare(column: pa.Array, model: Model, own: np.ndarray | None = None) -> np.ndarray:
    """Log-likelihood under the toxic model less that under the ordinary one, a
    letter, in the most toxic passage of each text.  ``own`` is the class of each text if the model
    has learned from it; each letter then leaves itself out."""
    doc, gram, short = _grams(column)
    context, lower, chance = gram // LETTERS, model.lower[short], []
    for k in (0, 1):
        seen, total = model.counts[k][gram], model.totals[k][context]
        if own is not None:
            mine = own[doc] == k
            seen, total = np.maximum(seen - mine, 0), np.maximum(total - mine, 0)
        chance.append((np.maximum(seen - DISCOUNT, 0) + model.free[k][context] * lower) / (total + 0.5))
    return _most_toxic(doc, np.log(chance[1] / chance[0]), len(column))


def _count(batches):
    """Counts of one task by class, with the slot in the shorter context."""
    counts, shorter = np.zeros((2, LONG * LETTERS), np.int64), np.full(LONG * LETTERS, SHORT * LETTERS, np.int32)
    for batch, column in slices(batches):
        doc, gram, short = _grams(column)
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[doc]
        for k in (0, 1):
            counts[k] += np.bincount(gram[toxic == k], minlength=counts.shape[1])
        # Where contexts share a slot, the smallest speaks for it whatever the order of the texts.
        np.minimum.at(shorter, gram, short.astype(np.int32))
    for k, table in enumerate(counts):
        slot = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(slot), k), pa.int32()), pa.array(slot, pa.int32()), pa.array(shorter[slot]),
             pa.array(table[slot])], names=["toxic", "slot", "shorter", "n"])


def _fit_curve(score: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature, by Newton's method with a small
    ridge so that separable classes give a finite slope."""
    x, theta = np.stack([score, np.ones(len(score))]), np.zeros(2)
    ridge = np.diag([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        gradient = x @ (weight * (toxic - p)) - ridge @ theta
        step = np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + ridge, gradient)
        theta = theta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(theta[0]), float(theta[1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic 0 or 1).

    Rows without an id, a text or a label teach nothing.  Without an example of
    both classes the model takes every text for ordinary."""
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    known = (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
             .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    found = (known.transform(in_small_batches).mapInArrow(_count, "toxic int, slot int, shorter int, n long")
             .groupBy("slot").agg(F.min("shorter").alias("shorter"), *[
                 F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1)]).toArrow())
    slot, shorter = found.column("slot").to_numpy(), found.column("shorter").to_numpy()
    counts = np.zeros((2, LONG * LETTERS), np.float32)
    for k in (0, 1):
        counts[k][slot] = found.column(f"n{k}").to_numpy()
    model = Model(counts, np.bincount(shorter, minlength=SHORT * LETTERS).astype(np.float32))
    if not counts.any(axis=1).all():
        model.slope, model.bias = 0.0, -30.0
        return model
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def compare(batches):
        for batch, column in slices(batches):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            step = np.round(_compare(column, shipped.value, toxic) / STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(toxic, pa.int32())],
                                             names=["step", "toxic"])

    curve = known.transform(in_small_batches).mapInArrow(compare, "step long, toxic int").groupBy("step", "toxic").count().toArrow()
    step, toxic, weight = (curve.column(c).to_numpy() for c in ("step", "toxic", "count"))
    model.slope, model.bias = _fit_curve(step * STEP, toxic, weight)
    return model


def with_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with column toxicity, the chance from 0 to 1 that a text is
    toxic; a column toxicity in ``docs`` is replaced.  Null, empty and letterless texts get the chance of a text that
    speaks for neither class."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(column):
        own = shipped.value
        return [1 / (1 + np.exp(-np.clip(own.slope * _compare(column, own) + own.bias, -30, 30)))]

    return add_columns(docs, "toxicity double", score)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    Returns doc_id, held_out (true where labels were not used), score and
    predicted (1 from a score of one half)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, labels.where(~held_out))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
