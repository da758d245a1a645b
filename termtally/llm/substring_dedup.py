"""Removes passages that also stand in an earlier document.

Runs of 13 words are the edges of a de Bruijn graph.  Edges are dealt out by the
smallest hash of the four-word runs inside them, so the edges of a path mostly
stay together.  Windows around a frequent phrase would crowd one group, so they are
counted first and dealt out by their own hash instead; equal windows still meet.
Where an edge occurs first is its source coordinate.  Repeated
edges that follow each other in a document and at their source alike form a
path without branches and are compacted to one span; joined by document, spans
cover what is removed.

A task sends on an edge only for the smallest document that it has seen it in
and settles the others itself.  A passage that a third of all documents share
thus costs one row for each few megabytes of text.  Edges travel packed, by
column, at about nine bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm.words import add_columns, in_small_batches, phrase_hashes, slices, word_hashes, words_of

WINDOW = 13
#: Words whose smallest hash decides where an edge is compared.
ANCHOR = 4
#: Bytes of text for each group of edges that is compared in one go.
GROUP_BYTES = 16 << 20
#: Groups at least, so that small inputs use many tasks too.
GROUPS = 256

#: Slots of phrases for each group.  Edges of a slot with more than ``CROWDED`` of
#: them, about a fifth of a full group, are spread over all groups.
SLOTS, CROWDED = 16, 1 << 19

#: Bytes of text whose repeats a task settles itself.
SLICE_BYTES = 4 << 20

_EDGES = "part int, docs binary, places binary, edges binary"
_SPANS = "doc_id long, spans binary"


def _pack(values: np.ndarray) -> bytes:
    """Differences of the values, with equal bytes next to each other so that
    the shuffle's compression finds them."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(packed, np.uint8).reshape(size, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _spans(doc: np.ndarray, place: np.ndarray, source: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """One row for each document: first and last place of runs of repeated
    edges whose source coordinates advance with them."""
    order = np.lexsort((place, doc))
    doc, place, source = doc[order], place[order], source[order]
    opens = np.ones(len(doc), bool)
    opens[1:] = (doc[1:] != doc[:-1]) | (np.diff(place) != 1) | (np.diff(source) != 1)
    start = np.flatnonzero(opens)
    stop = np.append(start[1:], len(doc)) - 1 if len(start) else start
    pairs = np.stack([place[start], place[stop]], axis=1).astype(np.int32)
    owner = doc[start]
    cuts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[:len(owner)])
    for a, b in zip(cuts, np.append(cuts[1:], len(owner))):
        yield int(owner[a]), pairs[a:b].tobytes()


def _repeated(edge: np.ndarray, doc: np.ndarray, place: np.ndarray):
    """In order of edge, document and place: the order, whether the edge occurs
    in a smaller document, and the index of its first occurrence."""
    order = np.lexsort((place, doc, edge))
    edge, doc = edge[order], doc[order]
    first = np.maximum.accumulate(np.where(
        np.append(True, edge[1:] != edge[:-1])[:len(edge)], np.arange(len(edge)), 0))
    return order, doc[first] < doc, order[first]


def _windows(batches, window: int):
    """For each slice of texts: hash, smallest hash inside, first word, document
    and place of every window, and which repeat one of the slice."""
    for batch, column in slices(batches, limit=SLICE_BYTES):
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        words = words_of(column)
        hashes = word_hashes(words)
        edge, at = phrase_hashes(words, hashes, window)
        if not len(edge):
            continue
        anchors = np.full(len(hashes), np.iinfo(np.uint64).max)
        short, where = phrase_hashes(words, hashes, min(ANCHOR, window))
        anchors[where] = short
        width, reach = window - min(ANCHOR, window) + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            anchors[:-step] = np.minimum(anchors[:-step], anchors[step:])
            reach += step
        doc, place = ids[words.doc[at]], words.position[at].astype(np.int32)
        yield edge, anchors[at], at, doc, place, _repeated(edge, doc, place)


def _crowded(docs: DataFrame, slots: int, window: int) -> np.ndarray:
    """Slots of phrases with too many edges for one group."""
    def count(batches):
        seen = np.zeros(slots, np.int64)
        for _, anchor, _, _, _, (order, later, _) in _windows(batches, window):
            seen += np.bincount((anchor[order[~later]] % np.uint64(slots)).astype(np.int64), minlength=slots)
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(seen[slot])], names=["slot", "n"])

    found = docs.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") > CROWDED).select("slot").toArrow().column("slot").to_numpy()


def _edges(parts: int, window: int, crowded: np.ndarray):
    def run(batches):
        for edge, anchor, at, doc, place, (order, later, source) in _windows(batches, window):
            spread = np.isin((anchor % np.uint64(parts * SLOTS)).astype(np.int64), crowded)
            part = (np.where(spread, edge, anchor) % np.uint64(parts)).astype(np.int32)
            settled = order[later]
            yield from _span_rows(_spans(doc[settled], place[settled], at[source[later]]), parts)
            rest = np.sort(order[~later])
            rest = rest[np.argsort(part[rest], kind="stable")]
            cuts = np.searchsorted(part[rest], np.arange(parts + 1))
            rows = [(p, rest[a:b]) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in rows], pa.int32()),
                 *[pa.array([pack(of) for _, of in rows], pa.binary()) for pack in (
                     lambda of: _pack(doc[of]), lambda of: _pack(place[of]), lambda of: edge[of].tobytes())]],
                names=["part", "docs", "places", "edges"])

    return run


def _span_rows(spans, parts: int) -> Iterator[pa.RecordBatch]:
    """Settled spans travel with the edges: they have no edges."""
    rows = list(spans)
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array([doc % parts for doc, _ in rows], pa.int32()),
             pa.array([np.int64(doc).tobytes() for doc, _ in rows], pa.binary()),
             pa.array([pairs for _, pairs in rows], pa.binary()), pa.nulls(len(rows), pa.binary())],
            names=["part", "docs", "places", "edges"])


def _compare(group: pa.Table) -> pa.Table:
    """Spans of one group of edges, and those that came settled."""
    settled = group.filter(pc.is_null(group.column("edges")))
    edges = group.filter(pc.is_valid(group.column("edges")))
    ids = [int(np.frombuffer(doc.as_py(), np.int64)[0]) for doc in settled.column("docs")]
    spans = settled.column("places").to_pylist()
    if edges.num_rows:
        read = lambda name, kind: np.concatenate([_unpack(x.as_py(), kind) for x in edges.column(name)])
        doc, place = read("docs", np.int64), read("places", np.int32)
        edge = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in edges.column("edges")])
        order, later, source = _repeated(edge, doc, place)
        again, source = order[later], source[later]
        for owner, pairs in _spans(doc[again], place[again], place[source].astype(np.int64) + (doc[source] << 32)):
            ids.append(owner)
            spans.append(pairs)
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "spans": pa.array(spans, pa.binary())})


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that repeat one of a smaller doc_id.

    One row for each document that has any: doc_id and spans, an array of packed
    pairs of 32-bit integers, the first word of the first and of the last window
    of a passage.  Spans may touch or overlap."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(GROUPS, size // GROUP_BYTES)
    texts = (docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
             .select(F.col("doc_id").cast("long"), "text").transform(in_small_batches))
    crowded = _crowded(texts, parts * SLOTS, window)
    return (texts.mapInArrow(_edges(parts, window, crowded), _EDGES)
            .groupBy("part").applyInArrow(_compare, _SPANS)
            .groupBy("doc_id").agg(F.collect_list("spans").alias("spans")))


def _remove(text: bytes, spans: list[bytes], window: int) -> tuple[int, int, bytes]:
    words = text.split()
    covered = np.zeros(len(words) + 1, np.int32)
    for first, last in np.frombuffer(b"".join(spans), np.int32).reshape(-1, 2):
        covered[first] += 1
        covered[last + window] -= 1
    keep = np.cumsum(covered)[:-1] == 0
    return len(words), len(words) - int(keep.sum()), b" ".join([words[i] for i in np.flatnonzero(keep)])


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text: the words left after
    every window of ``window`` words that also begins in a document of smaller
    doc_id is removed, joined by single spaces.

    Windows are judged on ``docs`` as given.  Null and empty texts have no words.
    Repeats within one document and between equal ids stay.  Rows without a
    doc_id keep all words.  Columns of these names in ``docs`` are replaced, and
    a column _spans is left out."""
    spans = repeated_spans(docs, window).withColumnRenamed("spans", "_spans")
    joined = docs.drop("_spans").join(spans, "doc_id", "left")
    schema = add_columns(docs, "n_words long, n_removed long, kept_text string", lambda column: []).schema
    taken = [name for name in schema.names if name not in ("n_words", "n_removed", "kept_text")]

    def run(batches):
        for batch, column in slices(batches):
            spans = batch.column("_spans").to_pylist()
            rows = [_remove(text.as_buffer().to_pybytes(), own or [], window) for text, own in zip(column, spans)]
            made = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in taken], *made], names=schema.names)

    return joined.transform(in_small_batches).mapInArrow(run, schema)


def dedup_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones:
    doc_id, n_words, n_removed and kept_sha256."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed",
                                        F.sha2("kept_text", 256).alias("kept_sha256"))
