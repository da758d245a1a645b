"""Byte-level BPE: texts to token ids and back.

A text is cut into pre-tokens by a pattern, and within each the pair of
neighbours with the lowest merge rank is merged until none is left.  The pairs
wait in a queue with one bucket per rank.  A bucket holds places in a linked
list of symbols; a bitmap of three levels, each bit standing for 64 below it,
finds the lowest rank in use by find-first-set.  A place whose pair has changed
since it was queued is skipped.

One queue serves all new pre-tokens of a few megabytes of text, so a step merges
thousands of pairs at once, also within one pre-token, as long as none of them
brings up a lower rank.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm.words import add_columns, span_hashes, text_bytes

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How a text falls into pre-tokens; ``_openings`` finds the same places.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text that share a queue.
QUEUED_BYTES = 4 << 20
#: Pre-tokens whose ids a worker remembers at most; then it starts anew.
REMEMBERED = 700_000

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NONE = np.int32((1 << 18) - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from lines of base64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of each code point."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    points = np.append(np.arange(0xD800), np.arange(0xE000, 0x110000)).astype("<u4")
    text = points.tobytes().decode("utf-32-le")
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for found in regex.finditer(pattern, text):
            kinds[points[found.start():found.end()]] = kind
    return kinds


def _openings(points: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a pre-token begins at each code point; ``doc`` is its text."""
    if not len(points):
        return np.zeros(0, bool)
    kind = _kinds()[points]
    new_text = np.append(True, doc[1:] != doc[:-1])
    before = np.append(np.uint8(_OTHER), kind[:-1])
    space = kind == _SPACE
    # The last space before something else stands apart; a plain one leads it.
    leads = space & ~np.append(space[1:] | new_text[1:], True)
    led = np.append(False, (leads & (points == 32))[:-1])
    opens = new_text | np.where(space, leads | (before != _SPACE), (before != kind) & ~led)
    quote = np.flatnonzero((points == ord("'")) & opens)
    after = lambda n: np.where((same := np.minimum(quote + n, len(points) - 1)) == quote + n,
                               np.where(doc[same] == doc[quote], points[same], 0), 0)
    one, two = after(1), after(2)
    size = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    for ending in ("re", "ve", "ll"):
        size[(one == ord(ending[0])) & (two == ord(ending[1]))] = 2
    quote, size = quote[size > 0], size[size > 0]
    opens[quote + 1] = False
    rest = quote + size + 1
    rest = rest[rest < len(points)]
    opens[rest[kind[rest] == _LETTER]] = True
    return opens


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` one after another."""
    total = np.cumsum(lengths)
    shift = np.repeat(starts - (total - lengths), lengths)
    return values[shift + np.arange(len(shift))]


class RankQueue:
    """Places in one bucket for each rank below 2**18."""

    def __init__(self):
        self.top, self.middle, self.low = 0, [0] * 64, [0] * 4096
        self.buckets: dict[int, list[np.ndarray]] = defaultdict(list)

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(ranks)]
        for rank, start, stop in zip(ranks[bounds[:-1]].tolist() if len(ranks) else [], bounds, bounds[1:]):
            self.buckets[rank].append(places[start:stop])
            self.low[rank >> 6] |= 1 << (rank & 63)
            self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank in use and its places in order, each once."""
        if not self.top:
            return None
        first_set = lambda word: (word & -word).bit_length() - 1
        a = first_set(self.top)
        b = a << 6 | first_set(self.middle[a])
        rank = b << 6 | first_set(self.low[b])
        self.low[b] &= ~(1 << (rank & 63))
        if not self.low[b]:
            self.middle[a] &= ~(1 << (b & 63))
            if not self.middle[a]:
                self.top &= ~(1 << a)
        places = np.sort(np.concatenate(self.buckets.pop(rank)))
        fresh = np.ones(len(places), bool)
        fresh[1:] = places[1:] != places[:-1]
        return rank, places[fresh]


class Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        pairs = []
        #: Ranks after whose merge no lower rank can appear.
        self.final = np.ones(len(tokens), bool)
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 20 | right, rank))
                    for part in (left, right):
                        self.final[part] &= part < rank
        pairs.sort()
        self.pair_keys = np.array([key for key, _ in pairs] + [1 << 62], np.int64)
        self.pair_ranks = np.array([rank for _, rank in pairs] + [_NONE], np.int32)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)

        self._forget()

    def _forget(self) -> None:
        """Known pre-tokens by hash, in order, with their stretch of known ids."""
        self.known, self.known_starts, self.known_sizes = np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64)
        self.known_ids = np.zeros(0, "<u4")

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Merge those of the pre-tokens that are new; ``hashes`` are in order."""
        if len(self.known) > REMEMBERED:
            self._forget()
        new = ~np.isin(hashes, self.known, assume_unique=True)
        ids, number = self.merge(_gather(data, starts[new], sizes[new]), sizes[new])
        known = np.append(self.known, hashes[new])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.known_starts = np.append(self.known_starts, np.cumsum(number) - number + len(self.known_ids))[order]
        self.known_sizes = np.append(self.known_sizes, number)[order]
        self.known_ids = np.append(self.known_ids, ids)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 20 | right
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NONE)

    def _brings_lower(self, rank: int, places: np.ndarray, symbol: np.ndarray, after: np.ndarray,
                      before: np.ndarray) -> np.ndarray:
        """Whether the merge at each place, after those before it, makes a pair of
        a lower rank with the symbol on either side."""
        none = len(symbol) - 1
        left, right = before[places], after[after[places]]
        merged = np.zeros(len(places), bool)
        merged[1:] = right[:-1] == places[1:]
        new = np.full(len(places), rank)
        with_left = np.where(left < none, self._rank(np.where(merged, rank, symbol[left]), new), _NONE)
        with_right = np.where(right < none, self._rank(new, symbol[right]), _NONE)
        return np.minimum(with_left, with_right) < rank

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pre-tokens that stand one after another in ``data``, and
        the number of ids of each."""
        size, ends = len(data), np.cumsum(lengths)
        if not size:
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        piece = np.repeat(np.arange(len(lengths)), lengths)
        symbol = np.append(self.bytes[data], 0)
        # Place ``size`` stands for "none" on both sides of a pre-token.
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends - 1], before[ends - lengths] = size, size
        after[size] = before[size:] = size
        pair = np.full(size + 1, _NONE, np.int32)

        def look(places: np.ndarray) -> None:
            right = after[places]
            ranks = np.where(right < size, self._rank(symbol[places], symbol[right]), _NONE)
            pair[places] = ranks
            queue.push(ranks[ranks != _NONE], places[ranks != _NONE])

        queue = RankQueue()
        look(np.arange(size))
        while (found := queue.pop()) is not None:
            rank, places = found
            places = places[pair[places] == rank]
            if not len(places):
                continue
            # Of overlapping pairs the first merges, then the third, and so on.
            number = np.arange(len(places))
            opens = np.ones(len(places), bool)
            opens[1:] = after[places[:-1]] != places[1:]
            every = places
            places = places[(number - np.maximum.accumulate(np.where(opens, number, 0))) % 2 == 0]
            if not self.final[rank]:
                # Where a merge brings up a lower rank, the later places of its pre-token wait.
                lower = places[self._brings_lower(rank, places, symbol, after, before)]
                if len(lower):
                    waits = lambda of: ((at := np.searchsorted(piece[lower], piece[of])) < len(lower)) & (
                        (stop := lower[np.minimum(at, len(lower) - 1)]) < of) & (piece[stop] == piece[of])
                    rest = every[waits(every)]
                    queue.push(np.full(len(rest), rank, np.int32), rest)
                    places = places[~waits(places)]
            gone = after[places]
            beyond = after[gone]
            symbol[places], pair[gone], symbol[gone] = rank, _NONE, -1
            after[places], before[beyond] = beyond, places
            before[size] = size
            left = before[places]
            look(np.concatenate([places, left[left < size]]))
        alive = np.flatnonzero(symbol[:size] >= 0)
        return symbol[alive].astype("<u4"), np.bincount(piece[alive], minlength=len(lengths))

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        data, offsets = text_bytes(column)
        if not len(data):
            return [b""] * len(column)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        at = np.flatnonzero((data & 0xC0) != 0x80)
        doc = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(at, offsets)))
        starts = at[_openings(points, doc)]
        sizes = np.diff(np.append(starts, len(data)))
        hashes, first, which = np.unique(span_hashes(data, starts, starts + sizes),
                                         return_index=True, return_inverse=True)
        self._learn(hashes, data, starts[first], sizes[first])
        at = np.searchsorted(self.known, hashes)[which]
        number = self.known_sizes[at]
        all_ids = _gather(self.known_ids, self.known_starts[at], number).tobytes()
        cuts = np.append(0, np.cumsum(number))[np.searchsorted(starts, offsets)] * 4
        return [all_ids[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that the ids of each text stand for."""
        ids = np.frombuffer(b"".join(packed), "<u4")
        sizes = self.token_sizes[ids]
        data = _gather(self.token_bytes, self.token_starts[ids], sizes).tobytes()
        number = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        cuts = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(number))].tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def _encoder(ranks: tuple) -> Encoder:
    return Encoder(dict(ranks))


def _shared_encoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[], Encoder]:
    """An encoder that each worker builds once from broadcast ranks."""
    shipped = spark.sparkContext.broadcast(tuple(ranks.items()))
    return lambda: _encoder(shipped.value)


def with_token_ids(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with column token_ids: the ids of the text as little-endian
    unsigned 32-bit integers.  Null and empty texts have none.  Special tokens
    are ordinary text.  A column token_ids in ``docs`` is replaced."""
    encoder = _shared_encoder(docs.sparkSession, ranks)
    return add_columns(docs, "token_ids binary", lambda column: [encoder().encode(column)], limit=QUEUED_BYTES)


def with_decoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with column decoded: the bytes that token_ids stand for.  Null
    ids decode to no bytes.  A column decoded in ``docs`` is replaced."""
    encoder = _shared_encoder(docs.sparkSession, ranks)
    return add_columns(docs, "decoded binary", lambda column: [encoder().decode(column.to_pylist())],
                       text="token_ids")


def with_round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``with_token_ids`` and ``with_decoded`` in one pass over the texts."""
    encoder = _shared_encoder(docs.sparkSession, ranks)

    def run(column):
        packed = encoder().encode(column)
        return [packed, encoder().decode(packed)]

    return add_columns(docs, "token_ids binary, decoded binary", run, limit=QUEUED_BYTES)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_round_trip(docs, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
