"""Words of Arrow text columns as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All words of a batch are found and hashed at once,
without a Python object per word.  ``slices`` keeps the work of one step to a
few megabytes of text whatever the batch size; a longer single text is a slice
of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Bytes that are hashed at once.  They take about fifty times their size, which a processor's cache should hold.
HASHED_BYTES = 1 << 15
SPACES = (9, 10, 11, 12, 13, 32)

_BASE = np.uint64(0x9E3779B97F4A7C1B)
_PRIME = (1 << 31) - 1
#: The bases of two polynomial hashes, and the first of the 31 bits of a value that each takes.
_BASES = ((1234567891, 0), (987654321, 33))
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def _gathered(batches: Iterable[pa.RecordBatch], text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Join small record batches until they hold about ``limit`` bytes of text."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(text).nbytes
        if size >= limit:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut record batches so that each holds at most ``limit`` bytes of text,
    or one longer text.  Each comes with its texts, null ones as empty."""
    for batch in _gathered(batches, text, limit):
        column = batch.column(text)
        packed = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
        column = pc.fill_null(column.cast(pa.large_binary() if packed else pa.large_string()), b"" if packed else "")
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start), column.slice(start, stop - start)
            start = stop


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df`` unchanged, after its session is told to hand rows to Python by
    the thousand.  With Spark's ten thousand, buffers for texts would take most of
    an executor's memory.  A number that the application set itself stays."""
    session = df.sparkSession
    if not session.sparkContext.getConf().contains(BATCH_ROWS):
        session.conf.set(BATCH_ROWS, "1000")
    return df


def add_columns(docs: DataFrame, fields: str, make: Callable[[pa.Array], list],
                text: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with new columns that ``make`` derives from a slice of texts.

    ``fields`` names and types them as DDL.  A column of ``docs`` that already
    has one of the names is replaced.  No row moves between tasks.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in docs.columns if c == text or c not in new.names]
    schema = StructType(docs.select(*map(quoted, kept)).schema.fields + new.fields)
    types = [to_arrow_type(f.dataType) for f in new.fields]

    def run(batches):
        for batch, column in slices(batches, text, limit):
            made = [pa.array(v, t) for v, t in zip(make(column), types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=schema.names)

    return docs.select(*map(quoted, kept)).transform(in_small_batches).mapInArrow(run, schema)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class Words:
    """Words of a slice in order: ``data[starts[i]:ends[i]]`` is word i and
    ``doc[i]`` the row that holds it; row d has words first[d] to first[d+1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    @property
    def position(self) -> np.ndarray:
        """Place of each word in its own text, from 0."""
        return np.arange(len(self.doc)) - self.first[self.doc]

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string column without nulls, and its row offsets."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    return held, ends - ends[0]


def words_of(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    table = np.ones(256, bool)
    table[list(SPACES)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, offsets)
    doc = np.repeat(np.arange(len(column)), np.diff(first))
    return Words(data, starts, ends, doc, first)


def letters_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes with A-Z in lower case and every run of other ASCII characters as
    one space, and the row offsets."""
    data, offsets = text_bytes(column)
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    fold[[i for i in range(128) if not 97 <= fold[i] <= 122]] = 32
    data = fold[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    # A text keeps its first space whatever the text before it ends in.
    keep[offsets[offsets < len(data)]] = True
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo the prime, by doubling."""
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.append(powers, powers * np.uint64(pow(base, len(powers), _PRIME)) % np.uint64(_PRIME))
    return powers.astype(np.uint32)


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Two polynomial hashes of each span of values, modulo a prime.  (Modulo a
    power of two, long spans of two alternating parts would collide.)"""
    joined, size = np.zeros(len(starts), np.uint64), 1 << max(20, len(values).bit_length())
    prime, total = np.uint64(_PRIME), np.zeros(len(values) + 1, np.uint64)
    for base, shift in _BASES:
        terms = values >> np.uint64(shift) & prime
        terms *= _powers(base, size)[:len(values)]
        # Adding the high bits to the low ones keeps the remainder and makes room for the sum.
        np.cumsum((terms & prime) + (terms >> np.uint64(31)), out=total[1:])
        back = _powers(pow(base, -1, _PRIME), size)[starts]
        joined = joined << np.uint64(32) | (total[ends] - total[starts]) % prime * back % prime
    return joined


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of each stretch of bytes; stretches are in order and apart."""
    values, sums = _byte_values(fold_case), np.empty(len(starts), np.uint64)
    cuts = np.flatnonzero(np.diff(starts // HASHED_BYTES, prepend=-1)).tolist()
    for first, last in zip(cuts, [*cuts[1:], len(sums)]):
        low, high = starts[first], ends[last - 1]
        sums[first:last] = _span_sums(values[data[low:high]], starts[first:last] - low, ends[first:last] - low)
    return mix(sums + (ends - starts).astype(np.uint64))


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of each word; ``fold_case`` takes A-Z as a-z."""
    return span_hashes(words.data, words.starts, words.ends, fold_case)


def phrase_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of
    the first word of each."""
    whole = np.flatnonzero(words.doc[size - 1:] == words.doc[:len(words.doc) - size + 1]
                           if len(words.doc) >= size else np.zeros(0, bool))
    return mix(_span_sums(hashes, whole, whole + size)), whole


def order_in_texts(doc: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The order by text, then by ``key``; what is equal stays in place.  Sorting each text by itself
    is several times faster than sorting a whole slice."""
    order = np.argsort(doc, kind="stable")
    key = key[order]
    cuts = [*np.flatnonzero(np.diff(doc[order], prepend=-1)).tolist(), len(doc)]
    for low, high in zip(cuts, cuts[1:]):
        order[low:high] = order[low:high][np.argsort(key[low:high], kind="stable")]
    return order
