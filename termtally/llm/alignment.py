"""Tokens of two tokenizers aligned by the bytes they cover.

Places where a token of both ends cut a text into groups; every token of one
side is linked with every token of the other in its group.  For each pair of ids the corpus-wide
number of documents that link it says which token of one vocabulary stands for which of the other.

The counts are made outside of memory.  Each slice of texts leaves its records (pair, document)
sorted and compressed, one run for each part of the first tokenizer's ids.  Tasks
merge the runs of a part through a heap, which counts each pair; as the first id leads the order, all
pairs of an id lie together and give its highest count.  A second pass over the
runs adds each pair's count to its documents.  A task gets a bounded number of
runs: a part with more of them, also one with a very frequent token, is dealt to
several tasks, whose counts are added up in between.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.llm.bpe import PATTERN, read_ranks
from termtally.llm.words import in_small_batches, slices
from termtally.session import new_work_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"
MODEL_FILE = "piece_bpe_32k.model"
#: Parts of the first tokenizer's ids, by their remainder.
PARTS = 8
#: Runs that one task merges, about; each comes from about a megabyte of text.
RUNS = 128
#: Links of a slice that are counted at once, about.
LINKS = 1 << 22

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_ALIGNED = f"slice long, row int, {_DOCUMENT}, part int, run binary"


def _added_up(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of their amounts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(amounts[order], first) if len(first) else amounts


class Aligner:
    """Aligns byte-level BPE ids of a text with a space in front and
    SentencePiece ids of the text, whose model adds that space itself."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n_b = self.pieces.get_piece_size()
        self.piece_bytes = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.n_b)))]
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_a[list(ranks.values())] = list(map(len, ranks))
        self.size_b = np.array(list(map(len, self.piece_bytes)))
        self.ids = max(len(self.size_a), self.n_b)
        self.written = [f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.ids)]

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers; none where a text's pieces do not join to the text."""
        a, b = [], self.pieces.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            spaced = " " + text
            if text and b"".join(map(self.piece_bytes.__getitem__, b[i])) == spaced.encode():
                a.append(self.bpe.encode_ordinary(spaced))
            else:
                a.append([])
                b[i] = []
        return a, b

    def align(self, texts: list[str]) -> tuple[list, tuple[np.ndarray, np.ndarray]]:
        """Figures of each text, and its linked pairs: keys of pair and row,
        sorted, with the number of links."""
        tokens = self.tokens(texts)
        (n_a, a), (n_b, b) = ((np.array(list(map(len, side)), np.int64), np.fromiter(chain(*side), np.int64))
                              for side in tokens)
        # Both sides cover the same bytes, so ends can be counted through all texts.
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        row = np.repeat(np.arange(len(texts)), n_a)[np.searchsorted(end_a, common)]
        links = np.bincount(group_a, minlength=len(common)) * np.bincount(group_b, minlength=len(common))
        n_links = np.zeros(len(texts), np.int64)
        np.add.at(n_links, row, links)
        figures = [n_a, n_b, np.bincount(row, minlength=len(texts)), n_links,
                   self._digests(a, b, group_a, group_b, row, n_a + n_b)]
        return figures, self._linked(a, b, group_a, group_b, row)

    def _digests(self, a, b, group_a, group_b, row, n_tokens) -> list[str]:
        """Hash of each text's groups, written as ids of both sides in order."""
        place = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(place, kind="stable")
        place = np.append(place[order], -2)
        same_group = place[1:] // 2 == place[:-1] // 2
        last = np.cumsum(n_tokens)
        mark = np.where(place[1:] == place[:-1], 0, np.where(same_group, 1, 2))
        mark[last[n_tokens > 0] - 1] = 3
        codes = (np.concatenate([a, b])[order] + mark * self.ids).tolist()
        return [sha256("".join(map(self.written.__getitem__, codes[end - n:end])).encode()).hexdigest() if n else ""
                for n, end in zip(n_tokens.tolist(), last.tolist())]

    def _linked(self, a, b, group_a, group_b, row) -> tuple[np.ndarray, np.ndarray]:
        once = lambda group, ids: np.unique(group * self.ids + ids, return_counts=True)
        (key_a, times_a), (key_b, times_b) = once(group_a, a), once(group_b, b)
        first_b = np.searchsorted(key_b, np.arange(len(row) + 1) * self.ids)
        group = key_a // self.ids
        partners = np.diff(first_b)[group]
        made, found = np.cumsum(partners), []
        cuts = np.flatnonzero(np.diff(made // LINKS, prepend=-1))
        for low, high in zip(cuts, [*cuts[1:], len(made)]):
            n = partners[low:high]
            left = np.repeat(np.arange(low, high), n)
            right = first_b[group[left]] + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
            pair = key_a[left] % self.ids * self.n_b + key_b[right] % self.ids
            found.append(_added_up(pair.astype(np.uint64) << _HALF | row[group[left]].astype(np.uint64),
                                   times_a[left] * times_b[right]))
        keys, times = zip(*found) if found else ([np.zeros(0, np.uint64)], [np.zeros(0, np.int64)])
        return _added_up(np.concatenate(keys), np.concatenate(times))


@lru_cache(maxsize=1)
def _aligner(ranks: tuple, model: bytes) -> Aligner:
    return Aligner(dict(ranks), model)


def _packed(keys: np.ndarray, times: np.ndarray) -> bytes:
    columns = (keys >> _HALF).astype(np.uint32), (keys & _LOW).astype(np.uint32), times.astype(np.uint64)
    return zstandard.compress(b"".join(c.tobytes() for c in columns))


def _unpacked(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, row and number of links of each record."""
    data = zstandard.decompress(run)
    n = len(data) // 16
    return (np.frombuffer(data, np.uint32, n), np.frombuffer(data, np.uint32, n, 4 * n),
            np.frombuffer(data, np.uint64, n, 8 * n).astype(np.int64))


def _aligned(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """A row for each document, and one for each run of a slice of documents."""
    shared = docs.sparkSession.sparkContext.broadcast((tuple(ranks.items()), model))
    schema = pa.schema([("slice", pa.int64()), ("row", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
                        ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                        ("groups_sha256", pa.string()), ("part", pa.int32()), ("run", pa.binary())])

    def run(batches):
        aligner, task = _aligner(*shared.value), TaskContext.get().partitionId() << 33
        for number, (batch, column) in enumerate(slices(batches), task):
            (*figures, digests), (keys, times) = aligner.align(column.to_pylist())
            n, part = len(column), (keys >> _HALF).astype(np.int64) // aligner.n_b % PARTS
            runs = [(i, _packed(keys[part == i], times[part == i])) for i in np.unique(part).tolist()]
            none = lambda size, of: pa.nulls(size, of)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, number)), pa.array(np.arange(n, dtype=np.int32)), batch.column("doc_id"),
                 *map(pa.array, figures), pa.array(digests), none(n, pa.int32()), none(n, pa.binary())], schema=schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(runs), number)), *[none(len(runs), f.type) for f in list(schema)[1:8]],
                 pa.array([i for i, _ in runs], pa.int32()), pa.array([r for _, r in runs], pa.binary())], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long"), "text").transform(in_small_batches)
    return rows.mapInArrow(run, _ALIGNED)


def _count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each pair in the runs of a group."""
    def counts(run: bytes) -> list[int]:
        pair, n = np.unique(_unpacked(run)[0], return_counts=True)
        return (pair.astype(np.uint64) << _HALF | n.astype(np.uint64)).tolist()

    runs = [counts(run.as_py()) for batch in batches for run in batch.column("run")]
    merged = np.fromiter(heapq.merge(*runs), np.uint64)
    pair, n = merged >> _HALF, (merged & _LOW).astype(np.int64)
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    part, share = (np.full(len(first), k.as_py(), np.int32) for k in key)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part), pa.array(share), pa.array(pair[first].astype(np.int64)), pa.array(np.add.reduceat(n, first))],
        names=["part", "share", "pair", "n"])


def _contribute(runs: pa.Table, known: pa.Table) -> pa.Table:
    """What the counts of its pairs add to each document of the runs."""
    known = known.sort_by("pair")
    pairs, n, best = (known.column(c).to_numpy() for c in ("pair", "n", "best"))
    out = []
    for number, run in zip(runs.column("slice").to_pylist(), runs.column("run")):
        pair, row, times = _unpacked(run.as_py())
        at = np.searchsorted(pairs, pair)
        rows, total = _added_up(row, times * n[at])
        out.append((np.full(len(rows), number), rows.astype(np.int32), total, _added_up(row, times * best[at])[1]))
    return pa.table(dict(zip(["slice", "row", "count_sum", "n_best"], map(np.concatenate, zip(*out)))))


def aligned_pairs(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> tuple[DataFrame, DataFrame]:
    """Aligned documents and counted pairs of ``docs`` (doc_id, text).

    Documents: doc_id, tokens of both sides, groups, links, the links whose pair is its first
    id's most frequent one (``n_best``, ties included), the sum of the links' counts and a hash
    of the groups.  Pairs: ids ``a`` and ``b``, number ``n`` of documents that link them, and ``best``.

    Each row counts as a document, repeated ones too.  A null or empty text, or one that
    the second tokenizer does not give back byte for byte, has no tokens and zeros.
    """
    spark = docs.sparkSession
    work, n_b = new_work_dir(spark, "alignment"), sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    aligned = saved(_aligned(docs, ranks, model), "aligned")
    runs = aligned.where("part IS NOT NULL").select("slice", "part", "run")
    shares = max(1, -(-runs.count() // (PARTS * RUNS)))
    runs = runs.withColumn("share", F.pmod(F.xxhash64("slice"), F.lit(shares)).cast("int"))
    group = ["part", "share"]
    counts = saved(runs.groupBy(*group).applyInArrow(_count, "part int, share int, pair long, n long"), "counts")
    totals = (counts.groupBy("pair").agg(F.sum("n").alias("n"))
              .select("pair", F.floor(F.col("pair") / n_b).cast("int").alias("a"), (F.col("pair") % n_b).cast("int").alias("b"), "n")
              .withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a"))))
    totals = saved(totals, "pairs")
    known = counts.drop("n").join(totals.select("pair", "n", F.col("best").cast("long").alias("best")), "pair")
    sums = (runs.groupBy(*group).cogroup(known.groupBy(*group))
            .applyInArrow(_contribute, "slice long, row int, count_sum long, n_best long")
            .groupBy("slice", "row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    documents = (aligned.where("part IS NULL").drop("part", "run").join(sums, ["slice", "row"], "left")
                 .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                         F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
    return documents, totals.select("a", "b", "n", "best")


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment figures of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, MODEL_FILE), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return aligned_pairs(docs, read_ranks(os.path.join(folder, RANKS_FILE)), model)[0]
