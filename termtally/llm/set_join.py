"""Documents linked by the Jaccard similarity of their word n-grams, exactly.

Two sets with a similarity of at least t share an item among the first few of
each, in any order common to all sets: this prefix leaves out as many items as a match must
share, less one.  Items are ordered by rising frequency, so prefixes hold rare items and few sets meet.

The join is made on groups.  Equal sets are one, and sets with the same prefix
and size form a group that enters the join as a single row.  Groups that share a
prefix item, and whose sizes allow a link, lie in one bucket.  Only connections
between sets are asked for, so most pairs of a large bucket never need a look:

1. Each set is compared with the first one of its group, and that one with the first one of each
   of its buckets.  This connects nearly all copies with small changes.
2. Buckets that still hold unconnected groups are expanded to their members.
   Those outside the largest component are held against all others, in blocks of
   bounded size: first by a parity bitmap of each set, whose differing bits never
   outnumber the differing items, and only where that leaves a partner by the sets themselves.
   A bitmap is as long as its set needs to differ from unrelated ones, about a 64th of the set.

Whole sets are large, so only those of groups that meet another are ever written or moved.

Frequencies are counted in 2**19 slots by hash, which bounds the table that
workers get; slots only order the items and never change a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtally.llm.words import in_small_batches, mix, order_in_texts, phrase_hashes, slices, word_hashes, words_of
from termtally.operators.components import bipartite_components
from termtally.session import new_work_dir

SHINGLE = 4
#: Two documents link if their sets share at least this percentage of their union.
PERCENT = 85
SLOTS = 1 << 19
#: Sets on either side of one comparison, about.
BLOCK = 400
#: Words of 64 bits in a parity bitmap, at least and at most.
BITMAP, LONGEST_BITMAP = 1 << 4, 1 << 11
#: Sets that are sent to all tasks at most, at about 60 bytes each.
SENT_SETS = 1_000_000

_SALTS = np.array([0, 0x9E3779B97F4A7C15], np.uint64)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle, by row.  A text with fewer words
    than a shingle has one of all its words; letters A to Z count as a to z."""
    words = words_of(column)
    hashes = word_hashes(words, fold_case=True)
    shingle, at = phrase_hashes(words, hashes, size)
    row = words.doc[at]
    for n in range(1, size):
        brief = np.flatnonzero(np.diff(words.first) == n)
        whole = np.full(len(brief), n, np.uint64)
        for i in range(n):
            whole = mix(whole + hashes[words.first[brief] + i])
        row, shingle = np.append(row, brief), np.append(shingle, whole)
    order = order_in_texts(row, shingle)
    row, shingle = row[order], shingle[order]
    first = np.append(True, (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1]))[:len(row)]
    return row[first], shingle[first]


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(SLOTS)).astype(np.int64)


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many sets hold a shingle of each slot."""
    def count(batches):
        seen = np.zeros(SLOTS, np.int64)
        for _, column in slices(batches):
            seen += np.bincount(_slot(shingle_sets(column, size)[1]), minlength=SLOTS)
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(seen[slot])], names=["slot", "n"])

    found = (docs.select("text").where(F.col("text") != "").transform(in_small_batches)
             .mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(SLOTS, np.int64)
    table[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return table


def _per_document(docs: DataFrame, size: int, fields: str, make) -> DataFrame:
    """All columns of ``docs`` but the text, the size ``n`` and a 128-bit key of each
    document's set, and the columns that ``make`` gives for rows and items of a slice with their cuts."""
    def run(batches):
        for batch, column in slices(batches):
            row, items = shingle_sets(column, size)
            cuts = np.searchsorted(row, np.arange(len(column) + 1))
            sums = [np.append(np.uint64(0), np.cumsum(mix(items ^ salt), dtype=np.uint64)) for salt in _SALTS]
            keys = [pa.array((total[cuts[1:]] - total[cuts[:-1]]).view(np.int64)) for total in sums]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(np.diff(cuts)), *keys, *make(row, items, cuts)], names=schema.names)

    kept = [c for c in docs.columns if c != "text"]
    schema = StructType(docs.select(*kept).schema.fields
                        + StructType.fromDDL(f"n long, key long, key2 long, {fields}").fields)
    return docs.transform(in_small_batches).mapInArrow(run, schema)


def _prefixes(docs: DataFrame, frequencies, size: int, percent: int) -> DataFrame:
    """Key, prefix and parity bitmap of each document's set."""
    def make(row, items, cuts):
        ordered = items[order_in_texts(row, frequencies.value[_slot(items)])].view(np.int64)
        n = np.diff(cuts)
        ends = cuts[:-1] + np.where(n > 0, n + percent * n // -100 + 1, 0)
        return [pa.array([ordered[low:high] for low, high in zip(cuts, ends)], pa.list_(pa.int64())),
                pa.array([_parity(items[low:high]).tobytes() for low, high in zip(cuts, cuts[1:])], pa.binary())]
    return _per_document(docs, size, "prefix array<long>, parity binary", make)


def _sent(sets: DataFrame) -> DataFrame:
    """``sets`` to join with: sent to all tasks up to a checked number, and shuffled beyond it."""
    return F.broadcast(sets) if sets.count() <= SENT_SETS else sets


def _whole_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Sorted items of the ``wanted`` sets (id, doc_id, key, key2), made again from their texts.

    A text is found by its id; where several rows share one, the key tells them apart.
    """
    by_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("by_id")
    wanted = wanted.select("id", by_id, F.col("key").alias("wanted"), F.col("key2").alias("wanted2"))
    texts = docs.select(by_id, "text").join(_sent(wanted), "by_id").dropDuplicates(["by_id", "id", "text"]).drop("by_id")
    items = lambda row, items, cuts: [pa.array([items[low:high].tobytes() for low, high in zip(cuts, cuts[1:])], pa.binary())]
    return _per_document(texts, size, "items binary", items).where("key = wanted AND key2 = wanted2").select("id", "items")


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose bitmaps allow a link."""
    def run(batches):
        for batch in batches:
            both = (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()).tolist()
            keep = [bool(_alike(np.bitwise_xor(*_bitmaps(pair)), n, percent))
                    for *pair, n in zip(*(batch.column(f"parity_{x}").to_pylist() for x in "ab"), both)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda x: sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(run, "a long, b long")


def _alike(differing: np.ndarray, both: np.ndarray | int, percent: int) -> np.ndarray:
    """Whether bitmaps differ no more than linked sets of ``both`` sizes together do."""
    return np.bitwise_count(differing).sum(axis=-1, dtype=np.int64) * (100 + percent) <= both * (100 - percent)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that link."""
    def run(batches):
        for batch in batches:
            keep = [_linked(*(np.frombuffer(v.as_py(), np.uint64) for v in pair), percent)
                    for pair in zip(batch.column("items_a"), batch.column("items_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda name: sets.select(F.col("id").alias(name), F.col("items").alias(f"items_{name}"))
    return (pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "items_a", "items_b")
            .transform(in_small_batches).mapInArrow(run, "a long, b long"))


def _parity(items: np.ndarray) -> np.ndarray:
    """A bitmap in which each item flips one bit, with a bit or more for each item up to the longest."""
    size = 64 * min(max(BITMAP, 1 << (len(items) // 64).bit_length()), LONGEST_BITMAP)
    bits = np.bincount((items >> np.uint64(20)).astype(np.int64) % size, minlength=size) % 2
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def _bitmaps(packed: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of the shortest one's length.  The parts of a longer one are
    laid over each other, which gives the bitmap that its set has at that length."""
    lengths = set(map(len, packed))
    words = min(lengths, default=8) // 8
    if len(lengths) < 2:
        return np.frombuffer(b"".join(packed), np.uint64).reshape(-1, words)
    return np.array([np.bitwise_xor.reduce(np.frombuffer(own, np.uint64).reshape(-1, words)) for own in packed], np.uint64)


def _partners(queries: pa.Table, rows: pa.Table, percent: int):
    """For each query its place and the rows that may link to it: those of other
    components whose size is near and whose bitmap differs no more than linked sets of both sizes do."""
    component, sizes = (rows.column(c).to_numpy() for c in ("component", "n"))
    maps = _bitmaps(queries.column("parity").to_pylist() + rows.column("parity").to_pylist())
    asked, maps = maps[:queries.num_rows], maps[queries.num_rows:]
    for place, (mine, n, own) in enumerate(zip(*(queries.column(c).to_pylist() for c in ("component", "n")), asked)):
        near = np.flatnonzero((component != mine) & (100 * np.minimum(sizes, n) >= percent * np.maximum(sizes, n)))
        yield place, near[_alike(maps[near] ^ own, sizes[near] + n, percent)] if len(near) else near


def _with_partner(percent: int):
    def find(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """Places of a bucket's sets that may link to another."""
        asking, asked = np.zeros(queries.num_rows, bool), np.zeros(rows.num_rows, bool)
        for place, near in _partners(queries, rows, percent):
            asking[place] = len(near)
            asked[near] = True
        return pa.concat_tables([table.filter(pa.array(found)).select(["item", "band", "id"])
                                 for table, found in ((queries, asking), (rows, asked))])
    return find


def _connections(percent: int):
    def between(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """Links that connect components, from each query to the rows of a block."""
        ids, component = (rows.column(c).to_numpy() for c in ("id", "component"))
        component, found = component.copy(), []
        unpacked = lambda table: [np.frombuffer(v.as_py(), np.uint64) for v in table.column("items")]
        items, asked = unpacked(rows), unpacked(queries)
        own, mine = (queries.column(c).to_pylist() for c in ("id", "component"))
        for place, near in _partners(queries, rows, percent):
            for i in near:
                # What an earlier link has joined needs no other.
                if component[i] != mine[place] and _linked(asked[place], items[i], percent):
                    found.append((own[place], ids[i]))
                    component[component == component[i]] = mine[place]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return between


def _in_blocks(rows: DataFrame, compare, schema: str) -> DataFrame:
    """Hand each bucket's sets outside its main component, and all its sets, to
    ``compare``, a block of either at a time."""
    dealt = lambda to: F.pmod(F.xxhash64("id"), to).cast("int")
    every = lambda to: F.explode(F.sequence(F.lit(0), F.col(to) - 1))
    pair = ["item", "band", "query_block", "block"]
    again = rows.sparkSession.createDataFrame([], rows.schema).unionAll(rows)  # columns of its own for the cogroup
    queries = rows.where("component != main").withColumn("query_block", dealt("query_blocks")).withColumn("block", every("blocks"))
    others = again.withColumn("query_block", every("query_blocks")).withColumn("block", dealt("blocks"))
    return queries.groupBy(*pair).cogroup(others.groupBy(*pair)).applyInArrow(compare, schema)


def _components(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("hub"))
    return bipartite_components(ends, "id", ["hub"])


def linked_documents(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id`` of every row of ``docs``
    (doc_id, text): the smallest doc_id that can be reached over links.

    Rows with repeated ids are documents of their own.  A document without words, or
    with a null text, has no shingles and no links.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "set_join")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    frequencies = spark.sparkContext.broadcast(_frequencies(docs, size))
    keyed = saved(_prefixes(docs, frequencies, size, percent).withColumn("row", F.monotonically_increasing_id()), "documents")
    # Equal sets are one, known by its first row; groups are known by their first set.  Prefixes
    # and bitmaps stay in the table of documents, where that row has them.
    same, alike = ["n", "key", "key2"], ["n", "g1", "g2"]
    filled = keyed.where("n > 0")
    sets = saved(filled.select("row", "doc_id", *same, F.xxhash64("prefix").alias("g1"), F.xxhash64(F.reverse("prefix")).alias("g2"))
                 .groupBy(*same).agg(F.min(F.struct("row", "doc_id", "g1", "g2")).alias("first"))
                 .select(F.col("first.row").alias("id"), *same, "first.doc_id", "first.g1", "first.g2"), "sets")
    bitmaps = filled.select(F.col("row").alias("id"), "n", "parity")
    groups = sets.groupBy(*alike).agg(F.min("id").alias("group"), F.count("*").alias("sets"))
    members = saved(sets.select("id", *alike).join(groups, alike).select("group", "id", "sets"), "members")

    places = (filled.select(F.col("row").alias("group"), "n", "prefix")
              .join(_sent(members.where("id = group").select("group")), "group")
              .select("group", "n", F.explode("prefix").alias("item")))
    met = saved(places.withColumn("held", F.count("*").over(Window.partitionBy("item"))).where("held > 1").drop("held"), "met")
    # Sizes of linked sets lie in one band or in neighbouring ones.
    low = F.floor(F.log("n") / F.log(F.lit(100 / percent)))
    banded = met.select("group", "item", F.explode(F.array(low, low + 1)).alias("band"))
    bucket = ["item", "band"]
    shared = banded.groupBy(*bucket).agg(
        F.min("group").alias("hub"), F.count("*").alias("held"), F.bit_xor(F.xxhash64("group")).alias("x"),
        F.bit_xor(F.xxhash64("group", F.lit(1))).alias("y")).where("held > 1")
    # Buckets with the same groups give the same pairs, so one of them will do.
    chosen = shared.groupBy("hub", "held", "x", "y").agg(F.min(F.struct(*bucket)).alias("b")).select("b.*", "hub")
    buckets = saved(banded.join(chosen, bucket).select(*bucket, "hub", "group"), "buckets")
    # The sets of one group are a bucket too.
    crowds = buckets.unionByName(
        members.where("id = group AND sets > 1").select(F.col("group").alias("item"), F.lit(-1).cast("long").alias("band"),
                                                        F.col("group").alias("hub"), "group"))

    def whole(ids: DataFrame, name: str) -> DataFrame:
        wanted = saved(ids.distinct().join(sets.select("id", "doc_id", "key", "key2"), "id"), f"{name}_ids")
        return saved(_whole_sets(docs, wanted, size), name)

    stars = (members.select(F.col("group").alias("a"), F.col("id").alias("b"))
             .unionByName(buckets.select(F.col("hub").alias("a"), F.col("group").alias("b")))
             .where("a != b").distinct())
    stars = saved(_possible(stars, bitmaps, percent), "stars")
    first = saved(_verified(stars, whole(stars.select(F.explode(F.array("a", "b")).alias("id")), "star_sets"), percent),
                  "first_links")
    placed = saved(members.join(_components(first), "id", "left")
                   .select("group", "id", F.coalesce("component", "id").alias("component")), "placed")

    # A hub has been compared with the first set of each group and with all of its own.  Where a bucket
    # has no others, only components besides the hub can still hold links.
    parts = (crowds.join(placed, "group").groupBy(*bucket, "component")
             .agg(F.count("*").alias("count"), F.bool_or(F.expr("id != hub")).alias("besides"),
                  F.bool_or(F.expr("id != group AND group != hub")).alias("unseen"))
             .groupBy(*bucket).agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("held"),
                                   F.count_if(F.col("besides")).alias("besides"), F.count("*").alias("components"),
                                   F.bool_or("unseen").alias("unseen"))
             .where("components > 1 AND (unseen OR besides > 1)")
             .select(*bucket, F.col("main.component").alias("main"),
                     F.ceil(F.col("held") / BLOCK).cast("int").alias("blocks"),
                     F.ceil((F.col("held") - F.col("main.count")) / BLOCK).cast("int").alias("query_blocks")))
    unsettled = saved(crowds.drop("hub").join(parts, bucket).join(placed, "group").join(bitmaps, "id"), "unsettled")
    near = saved(_in_blocks(unsettled, _with_partner(percent), "item long, band long, id long").distinct(), "near")
    compared = saved(unsettled.join(near, [*bucket, "id"]).join(whole(near.select("id"), "near_sets"), "id"), "compared")
    late = saved(_in_blocks(compared, _connections(percent), "a long, b long"), "late_links")
    component = (placed.select("id").join(_components(first.unionByName(late)), "id", "left")
                 .select("id", F.coalesce("component", "id").alias("component")))

    classes = saved(sets.select("id", *same).join(component, "id").drop("id"), "classes")
    classed = filled.select("doc_id", *same).join(classes, same).select("doc_id", "n", "component")
    smallest = classed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (classed.join(smallest, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .unionByName(keyed.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"),
                                                     F.col("doc_id").alias("component_id"))))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's set of four-word shingles and the component it is linked into."""
    return linked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
