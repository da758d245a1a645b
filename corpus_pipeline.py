"""Prepares a corpus for language-model training.

Toxic documents go, one document of each near-duplicate class stays, passages of
earlier documents are cut, documents that hold benchmark items go, and what is
left is encoded.  Each stage is written to the shared folder and read again, so
a lost executor costs the work of one stage at most.

Documents may have columns of any name besides doc_id and text; all stages hand
them on unchanged.  A row without a doc_id cannot be told from others: it may go
as toxic, and otherwise passes with its text as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm import bpe, decontamination, near_duplicates, substring_dedup, toxicity
from termtally.llm.words import quoted
from termtally.session import new_work_dir

#: Words of a benchmark item that a document must hold to be dropped; fewer can stand there by chance.
LEAKED_WORDS = 6


def _bundled(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns as one, whose names then clash with nothing."""
    others = [F.col(quoted(name)) for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(0).alias("_last")).alias("others"))


def _unbundled(bundled: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of that name out of ``_bundled`` rows, some of them changed."""
    held = lambda name: F.col(name) if name in ("doc_id", "text") else F.col("others").getField(name)
    return bundled.select(*[changed.pop(name, held(name)).alias(name) for name in columns],
                          *[value.alias(name) for name, value in changed.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not, learned from all labels."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.with_toxicity(_bundled(docs), model)
    return _unbundled(scored.where(F.col("toxicity") < 0.5), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest doc_id from each near-duplicate class."""
    known = docs.where(F.col("doc_id").isNotNull())
    # Rows that share a doc_id stay if one of them stands for its class.
    gone = (near_duplicates.near_duplicates(known).groupBy("doc_id").agg(F.max("class_id").alias("class_id"))
            .where("doc_id != class_id").select("doc_id"))
    return docs.join(gone, "doc_id", "left_anti").select(*map(quoted, docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those with passages of earlier ones without them.  A
    document that has none keeps its text to the letter."""
    left, cut = substring_dedup.without_repeats(_bundled(docs)), F.col("n_removed") > 0
    changed = {"text": F.when(cut, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.char_length("kept_text").cast("long")).otherwise(F.col("others.n_chars"))
    return _unbundled(left, docs.columns, **changed)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, or only a few words of one."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, benchmark).where(F.col("n_same") >= LEAKED_WORDS)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*map(quoted, docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with token_ids, n_tokens and exact: whether the ids decode
    to the text again.  Columns of these names in ``docs`` are replaced."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    made = {"token_ids": F.col("token_ids"), "n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
            "exact": F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")}
    return _unbundled(bpe.with_round_trip(_bundled(docs), ranks), [c for c in docs.columns if c not in made], **made)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
