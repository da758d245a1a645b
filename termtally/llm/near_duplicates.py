"""Near-duplicate texts by consistent weighted sampling.

A text is a set of five-word shingles.  A shingle weighs its number of
occurrences times the mean inverse document frequency of its words.  Improved
consistent weighted sampling draws one shingle of each text again and again so
that two texts draw the same one as often as their weighted Jaccard similarity
says.  Texts that agree on a band of draws are candidates, and a pair counts as
a link if its exact weighted Jaccard similarity is 0.8 or more.  Classes are the
texts connected by links.

Equal texts are collapsed first.  Within a bucket every text is compared with
the smallest one, which joins most near copies.  Texts that it leaves outside a
bucket's largest class are then held against the bucket, a block of them against a block
of the bucket at a time, except where the triangle inequality rules a link out: one less the similarity is a distance,
so two texts of one link lie about equally far from a third.  Only links leave a
block, never pairs.

Inverse document frequencies are counted in 2**18 slots by word hash, which
bounds the table that workers get.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm.words import in_small_batches, mix, order_in_texts, phrase_hashes, slices, word_hashes, words_of
from termtally.operators.components import bipartite_components
from termtally.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILAR = 0.8
#: Two texts with similarity 0.8 agree on a band of three draws with a chance of
#: one half, and on none of twelve bands with one of 1 in 5,000.
BANDS, DRAWS = 12, 3
SLOTS = 1 << 18
#: Texts of a bucket on either side of one comparison, about.
BLOCK = 500
#: Shingles that one draw looks at together, few enough to stay in a processor's cache.
DRAWN_SHINGLES = 1 << 14

_TABLE = 1 << 16


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency for each slot of word hashes."""
    def count(batches):
        seen, rows = np.zeros(SLOTS, np.int64), 0
        for _, column in slices(batches):
            words = words_of(column)
            pairs = np.sort(words.doc * SLOTS + _slot(word_hashes(words)))
            fresh = np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]
            seen += np.bincount(pairs[fresh] % SLOTS, minlength=SLOTS)
            rows += len(column)
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(slot, -1)), pa.array(np.append(seen[slot], rows))],
                                         names=["slot", "n"])

    found = (docs.select("text").where(F.col("text").isNotNull()).transform(in_small_batches).mapInArrow(count, "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    slot, n = found.column("slot").to_numpy(), found.column("n").to_numpy()
    weights = np.ones(SLOTS)
    weights[slot[slot >= 0]] = n[slot >= 0]
    return np.log1p(max(1, n[slot < 0].sum()) / weights).astype(np.float32)


def _shingles(column: pa.Array, weights: np.ndarray):
    """Text, hash and weight of its shingles, by text and hash.  A text of fewer
    than five words is one shingle."""
    words = words_of(column)
    hashes = word_hashes(words)
    idf = weights[_slot(hashes)].astype(np.float64)
    shingle, at = phrase_hashes(words, hashes, SHINGLE)
    total = np.append(0, np.cumsum(idf))
    doc, weight = words.doc[at], (total[at + SHINGLE] - total[at]) / SHINGLE
    for size in range(1, SHINGLE):
        brief = np.flatnonzero(np.diff(words.first) == size)
        start = words.first[brief]
        whole = np.zeros(len(brief), np.uint64)
        for i in range(size):
            whole = mix(whole + hashes[start + i])
        doc, shingle = np.append(doc, brief), np.append(shingle, whole)
        weight = np.append(weight, (total[start + size] - total[start]) / size)
    order = order_in_texts(doc, shingle)
    doc, shingle, weight = doc[order], shingle[order], weight[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1]))[:len(doc)])
    return doc[first], shingle[first], np.round(np.add.reduceat(weight, first) if len(first) else weight, 4)


def _draws(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, bands: int, draws: int):
    """Texts with shingles, and the mark of the shingle that each draw takes.

    The chances of a shingle come from tables by bits of its hash.  The mark is
    the smallest sampled value itself: it depends on the shingle and its
    quantised weight alone, so equal marks are equal draws."""
    random = np.random.default_rng(5)
    gamma, gap = random.gamma(2, 1, _TABLE), random.random(_TABLE)
    log_c = np.log(random.gamma(2, 1, _TABLE))
    first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])[:len(doc)])
    log_weight, low = np.log(np.maximum(weight, 1e-4)), _TABLE - 1
    marks, sampled = np.empty((bands * draws, len(first))), np.empty(len(doc))
    for i in range(bands * draws):
        salt = np.uint64((i + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        for start in range(0, len(doc), DRAWN_SHINGLES):
            part = slice(start, start + DRAWN_SHINGLES)
            x = mix(shingle[part] + salt).view(np.int64)  # numpy looks up signed places much faster
            r, b = gamma[x & low], gap[(x >> 16) & low]
            steps = np.floor(log_weight[part] / r + b)
            sampled[part] = log_c[(x >> 32) & low] - r * (steps - b + 1)
        marks[i] = np.minimum.reduceat(sampled, first)
    return doc[first], marks.view(np.uint64).reshape(bands, draws, len(first))


def _signatures(docs: DataFrame, weights) -> DataFrame:
    """doc_id, a 128-bit key of the text as two numbers, and its bands."""
    def run(batches):
        for batch, column in slices(batches):
            doc, shingle, weight = _shingles(column, weights.value)
            bands: list = [None] * batch.num_rows
            if len(doc):
                owner, marks = _draws(doc, shingle, weight, BANDS, DRAWS)
                joined = np.zeros((BANDS, len(owner)), np.uint64)
                for i in range(DRAWS):
                    joined = mix(joined + marks[:, i])
                for i, row in zip(owner, joined.T.view(np.int64)):
                    bands[i] = row
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "key", "key2")), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "key", "key2", "bands"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("key"),
                        F.xxhash64(F.reverse("text"), F.octet_length("text")).alias("key2"), "text")
    return keyed.transform(in_small_batches).mapInArrow(run, "doc_id long, key long, key2 long, bands array<long>")


def _vectors(docs: DataFrame, weights) -> DataFrame:
    def run(batches):
        for batch, column in slices(batches):
            doc, shingle, weight = _shingles(column, weights.value)
            cuts = np.searchsorted(doc, np.arange(len(column) + 1))
            packed = [shingle[a:b].tobytes() + weight[a:b].astype(np.float32).tobytes()
                      for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())],
                                             names=["doc_id", "vector"])

    return docs.transform(in_small_batches).mapInArrow(run, "doc_id long, vector binary")


def _unpacked(vector: bytes) -> tuple[np.ndarray, np.ndarray, float]:
    """Shingles, their weights and the sum of these."""
    n = len(vector) // 12
    weight = np.frombuffer(vector, np.float32, offset=n * 8)
    return np.frombuffer(vector, np.uint64, n), weight, weight.sum(dtype=np.float64)


def _jaccard(a: tuple, b: tuple) -> float:
    (x, v, v_sum), (y, w, w_sum) = a, b
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    common = np.minimum(v, w[at])[y[at] == x].sum(dtype=np.float64)
    return float(common / (v_sum + w_sum - common))


def _compare(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Weighted Jaccard similarity of each pair (a, b)."""
    def run(batches):
        for batch in batches:
            near = [_jaccard(_unpacked(x.as_py()), _unpacked(y.as_py())) for x, y in zip(batch.column("va"), batch.column("vb"))]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(near, pa.float64())],
                                             names=["a", "b", "near"])

    of = lambda name: vectors.select(F.col("doc_id").alias(name), F.col("vector").alias(f"v{name}"))
    return (pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "va", "vb")
            .transform(in_small_batches).mapInArrow(run, "a long, b long, near double").checkpoint())


def _links_between(queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Links from each query to the rows of a block that are in other components."""
    links = []
    columns = ("text_id", "component", "near", "vector")
    ids, component, near, vector = (rows.column(c).to_pylist() for c in columns)
    component, near = np.array(component, np.int64), np.array(near, np.float64)
    vector = [_unpacked(packed) for packed in vector]
    total = np.array([weight for *_, weight in vector])
    for own, mine, to_pivot, packed in zip(*(queries.column(c).to_pylist() for c in columns)):
        asked = _unpacked(packed)
        # What two texts share weighs no more than the lighter one.
        heavy_enough = np.minimum(total, asked[2]) >= (SIMILAR - 1e-6) * np.maximum(total, asked[2])
        for i in np.flatnonzero((component != mine) & heavy_enough & (np.abs(near - to_pivot) <= 1 - SIMILAR + 1e-6)):
            like = _jaccard(asked, vector[i])
            if like >= SIMILAR:
                links.append((own, ids[i], like))
    a, b, like = zip(*links) if links else ((), (), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "near": pa.array(like, pa.float64())})


def _classes(compared: DataFrame) -> DataFrame:
    links = compared.where(F.col("near") >= SIMILAR)
    ends = links.select(F.explode(F.array("a", "b")).alias("text_id"), F.col("a").alias("hub"))
    return bipartite_components(ends, "text_id", ["hub"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of every row of ``docs`` (doc_id, text; doc_id unique): doc_id and
    class_id, the smallest doc_id of the class.

    Equal texts, empty ones too, are one class; a null text is a class of its
    own.  A text of fewer than five words matches only texts of the same words."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    weights = spark.sparkContext.broadcast(word_weights(docs))
    texts = docs.where(F.col("text").isNotNull())
    signed = _signatures(texts, weights).checkpoint()
    distinct = signed.groupBy("key", "key2").agg(F.min("doc_id").alias("text_id"), F.first("bands").alias("bands"))
    places = distinct.select("text_id", F.posexplode("bands").alias("band", "value"))
    bucket = ["band", "value"]
    shared = places.groupBy(*bucket).agg(F.min("text_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = places.join(shared.drop("n"), bucket).checkpoint()
    chosen = members.select("text_id").distinct()
    vectors = _vectors(texts.join(chosen, F.col("doc_id") == F.col("text_id")).select("doc_id", "text"),
                       weights).checkpoint()

    first = _compare(members.where("text_id != pivot").select(F.col("pivot").alias("a"), F.col("text_id").alias("b"))
                     .distinct(), vectors)
    # Pivots have been compared with all texts of their buckets, so only the others can hold unknown links.
    placed = (members.where("text_id != pivot").join(_classes(first), "text_id", "left")
              .withColumn("component", F.coalesce("component", "text_id"))
              .join(first.select(F.col("a").alias("pivot"), F.col("b").alias("text_id"), "near"), ["pivot", "text_id"])
              .checkpoint())
    main = (placed.groupBy(*bucket, "component").count()
            .groupBy(*bucket).agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("n"),
                                  F.sum("count").alias("size"))
            .where("n > 1").select(*bucket, F.col("main.component").alias("main"),
                                   F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"),
                                   F.ceil((F.col("size") - F.col("main.count")) / BLOCK).cast("int").alias("query_blocks")))
    left = (placed.join(main, bucket)
            .join(vectors.withColumnRenamed("doc_id", "text_id"), "text_id")
            .select(*bucket, "text_id", "component", "near", "vector", "blocks", "query_blocks",
                    (F.col("component") != F.col("main")).alias("apart")).checkpoint())
    dealt = lambda to: F.pmod(F.xxhash64("text_id"), to).cast("int")
    every = lambda to: F.explode(F.sequence(F.lit(0), F.col(to) - 1))
    again = spark.createDataFrame([], left.schema).unionAll(left)  # columns of its own for the cogroup
    queries = (left.where("apart").withColumn("query_block", dealt("query_blocks")).withColumn("block", every("blocks"))
               .groupBy(*bucket, "query_block", "block"))
    rows = (again.withColumn("query_block", every("query_blocks")).withColumn("block", dealt("blocks"))
            .groupBy(*bucket, "query_block", "block"))
    late = queries.cogroup(rows).applyInArrow(_links_between, "a long, b long, near double")
    classes = _classes(first.unionByName(late))
    named = (distinct.select("key", "key2", "text_id").join(classes, "text_id", "left")
             .select("key", "key2", F.coalesce("component", "text_id").alias("class_id")))
    return (signed.select("doc_id", "key", "key2").join(named, ["key", "key2"]).select("doc_id", "class_id")
            .unionByName(docs.where(F.col("text").isNull()).select("doc_id", F.col("doc_id").alias("class_id"))))


def classify_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id and class_id."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
