"""Document fingerprints from closed syncmers.

A text is read as pieces: words, and in longer stretches without a space the 16
characters from each one on, so that an added character shifts nothing.  A run of
three pieces is an anchor if the smallest of its piece hashes is the first or
the last.  That depends on nothing outside the run, so an edit changes only the
anchors that touch it, and equal passages have equal anchors wherever they
stand.  ``anchor_places`` gives all anchors with their positions, and
``shared_passages`` finds by them where two texts agree, however long they are.
A fingerprint keeps the 64 smallest anchor hashes; two fingerprints estimate the
share of anchors that their texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Group 1 is a piece: a word of at most 16 characters, or the characters from one within a longer stretch.
PIECE = r"(?=(\S{1,16}))(?:(?<!\S)\S{1,16}(?!\S)|\S)"
SKETCH = 64
#: Documents in one range of ids, and ranges at most, when neighbours are sought.
RANGE_ROWS, RANGES = 2_000, 1 << 16


def with_places(docs: DataFrame, text: str, out: str) -> DataFrame:
    """``docs`` with array ``out``: hash and position of every anchor of the
    text, in order.  The position is the number of the anchor's first piece, from
    0.  Marks before and after the pieces give short and empty texts anchors too;
    one that begins in a mark has a negative position.  A null text counts as
    empty.  A column ``out`` in ``docs`` is replaced."""
    hashes = F.col("_hashes")
    pieces = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PIECE), F.lit(1))
    edge = F.array(F.lit(1).cast("long"), F.lit(2).cast("long"))
    hashed = docs.drop(out).withColumn(
        "_hashes", F.concat(edge, F.transform(pieces, lambda piece: F.xxhash64(piece)), edge))

    def anchor(first: Column, i: Column) -> Column:
        middle, last = F.get(hashes, i + 1), F.get(hashes, i + 2)
        return F.when((first <= middle) | (last <= middle),
                      F.struct(F.xxhash64(first, middle, last).alias("anchor"), (i - 2).alias("position")))

    runs = F.transform(F.slice(hashes, 1, F.size(hashes) - 2), anchor)
    return hashed.withColumn(out, F.array_compact(runs)).drop("_hashes")


def with_anchors(docs: DataFrame, text: str, out: str) -> DataFrame:
    """``docs`` with array ``out``: the smallest anchor hashes of the text, in
    order, 32 bits of each.  A column ``out`` in ``docs`` is replaced."""
    short = F.transform(F.col("_places.anchor"), lambda x: F.shiftrightunsigned(x, 32))
    anchors = F.slice(F.sort_array(F.array_distinct(short)), 1, SKETCH)
    return with_places(docs, text, "_places").withColumn(out, anchors).drop("_places")


def anchor_places(docs: DataFrame) -> DataFrame:
    """Every anchor of ``docs`` (doc_id, text): doc_id, anchor and position."""
    # Without "outer", Spark filters by the array's size first and hashes all pieces anew for each anchor.
    return (with_places(docs.select("doc_id", "text"), "text", "places")
            .select("doc_id", F.inline_outer("places")).where(F.col("anchor").isNotNull()))


def shared_passages(docs: DataFrame, others: DataFrame) -> DataFrame:
    """Where texts of ``docs`` and ``others`` (doc_id, text) have anchors in common.

    One row for each doc_id, other_id and shift, by how many pieces the passage
    stands later in the other text: n_anchors, and first and last, the positions
    of the first and last common anchor in the text of doc_id."""
    other = anchor_places(others).select("anchor", F.col("doc_id").alias("other_id"), F.col("position").alias("_at"))
    return (anchor_places(docs).join(other, "anchor")
            .groupBy("doc_id", "other_id", (F.col("_at") - F.col("position")).alias("shift"))
            .agg(F.count("*").alias("n_anchors"), F.min("position").alias("first"), F.max("position").alias("last")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors, from 0 to 1: the part of the smallest
    hashes of both fingerprints together that is in each."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    common = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return F.when(F.size(smallest) > 0, common / F.size(smallest)).otherwise(1.0)


def fingerprint(anchors: Column) -> Column:
    """The anchor hashes as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(anchors, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def _range_bounds(docs: DataFrame) -> list[int]:
    """Ids that part ``docs`` into ranges of about ``RANGE_ROWS`` rows, in order."""
    ranges = max(1, min(RANGES, docs.where(F.col("doc_id").isNotNull()).count() // RANGE_ROWS))
    shares = [i / ranges for i in range(1, ranges)]
    return sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] or [])) if shares else []


def _range_of(doc_id: Column, bounds: list[int]) -> Column:
    """How many of the bounds are at most ``doc_id``, by binary search."""
    held = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    found = F.lit(0)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))] or [F.lit(0)])
    if bounds:
        found = F.aggregate(steps, found, lambda below, step: F.when(
            F.get(held, below + step - 1) <= doc_id, below + step).otherwise(below))
    return F.when(doc_id.isNotNull(), found)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` (doc_id unique) with next_<column> from the document with the
    next smaller doc_id; the smallest is followed by the largest.

    Rows are dealt to ranges of ids that hold about as many rows each.  The first
    row of a range also goes to the range before it, so each row finds its
    successor in its own range."""
    dealt = docs.withColumn("_range", _range_of(F.col("doc_id"), _range_bounds(docs)))
    firsts = dealt.groupBy("_range").agg(F.max("doc_id").alias("doc_id"))
    before = firsts.select("doc_id", F.coalesce(
        F.lag("_range").over(Window.orderBy(F.desc("_range"))),
        F.min("_range").over(Window.partitionBy())).alias("_before"))
    both = (dealt.join(F.broadcast(before), "doc_id", "left")
            .withColumn("_copy", F.explode(F.when(F.col("_before").isNull(), F.array(F.lit(False)))
                                           .otherwise(F.array(F.lit(False), F.lit(True)))))
            .withColumn("_range", F.when(F.col("_copy"), F.col("_before")).otherwise(F.col("_range"))))
    down = Window.partitionBy("_range").orderBy("_copy", F.desc("doc_id"))
    return (both.withColumns({f"next_{c}": F.lead(c).over(down) for c in columns})
            .where(~F.col("_copy")).drop("_range", "_before", "_copy"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, in which the
    beginning of the next document replaces the second half.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: likeness to the edited text and to the next
    document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(with_anchors(docs, "text", "anchors"), ["text", "anchors"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = paired.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), "anchors", "next_anchors",
        F.concat(F.substring("text", F.lit(1), n_chars - half),
                 F.substring("next_text", F.lit(1), half)).alias("edited"))
    return with_anchors(edited, "edited", "edited_anchors").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("anchors")).alias("fingerprint"),
        fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))
