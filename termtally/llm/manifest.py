"""A hash tree over a dataset, with a proof for every row.

The rows of a group (such as a source) are leaves in order.  Every ``fan_out``
neighbours are hashed into a parent, level by level, up to one root per group; the roots of the
groups, in order, form a last tree in the same way.  A row's proof holds the other
hashes on its way to the root, so anyone can check one row against the root
without reading the rest.

Each level joins every node with its siblings, whose places follow from its
own by shifting the slot within the run; then the node in slot 0 gives the
parent.  Proofs are put together on the way back down.  No step gathers a
group: even the places of rows within one come from a sort spread over all tasks.

Digests are kept as 32 bytes and hashed as lower-case hexadecimal text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.session import new_work_dir

FAN_OUT = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE = ["group", "at"]
_PROOF = "array<struct<before: binary, after: binary>>"


def hex_text(digest: Column) -> Column:
    """Digests, joined or single, as lower-case hexadecimal text."""
    return F.lower(F.hex(digest))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and
    the value, and ``-`` for null, so no two rows are written alike."""
    texts = [value.cast("string") for value in values]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                              for t in texts]))


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: _digest(hex_text(F.concat(step["before"], node, step["after"]))))


def _saved(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.  Unlike
    a checkpoint, this keeps nothing that the planner has inferred about the rows, which
    would grow from level to level."""
    path = new_work_dir(df.sparkSession, "manifest")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _placed(rows: DataFrame) -> DataFrame:
    """Add each row's place in its group (``at``) and the group's size (``n``).

    ``rows`` has ``group``, ``key`` and ``leaf``.  They are sorted over all tasks; a row's
    place is its place within the task's part of the group, after the rows that
    earlier tasks hold.
    """
    order = ["group", "key", "leaf"]
    dealt = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("row", F.monotonically_increasing_id())
             .withColumn("part", F.shiftright("row", 33)).transform(_saved))
    parts = dealt.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("held"))
    group = Window.partitionBy("group")
    before = F.sum("held").over(group.orderBy("part")) - F.col("held")
    starts = parts.select("group", "part", (before - F.col("first")).alias("shift"), F.sum("held").over(group).alias("n"))
    return (dealt.join(starts, ["group", "part"]).withColumn("at", F.col("row") + F.col("shift"))
            .drop("row", "part", "shift"))


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add the digests of a node's siblings ``before`` and ``after`` it."""
    slot = F.col("at") % fan_out
    joined = nodes
    for shift in range(1, fan_out):
        sibling = nodes.select("group", F.col("at").alias(f"at_{shift}"), F.col("leaf").alias(f"leaf_{shift}"))
        joined = (joined.withColumn(f"at_{shift}", F.col("at") - slot + (slot + shift) % fan_out)
                  .join(sibling, ["group", f"at_{shift}"], "left"))
    # By shift, the later siblings come first and then, from slot 0 on, the earlier ones.
    part = lambda earlier: F.concat(*[
        F.when((F.col(f"at_{s}") < F.col("at")) == earlier, F.coalesce(f"leaf_{s}", F.lit(b""))).otherwise(F.lit(b""))
        for s in range(1, fan_out)])
    return joined.select(*nodes.columns, part(True).alias("before"), part(False).alias("after"))


def _tree(leaves: DataFrame, fan_out: int) -> tuple[DataFrame, DataFrame]:
    """Roots (group, leaf) and proofs (group, at, proof) of placed leaves; a
    leaf that is alone in its group has no proof."""
    nodes = leaves.select(*_NODE, "n", "leaf")
    levels, roots = [], [nodes.where("n = 1")]
    size = nodes.agg(F.max("n")).first()[0] or 1
    while size > 1:
        level = _with_siblings(nodes.where("n > 1"), fan_out).transform(_saved)
        levels.append(level)
        nodes = level.where(F.col("at") % fan_out == 0).select(
            "group", F.floor(F.col("at") / fan_out).alias("at"), F.ceil(F.col("n") / fan_out).alias("n"),
            _digest(hex_text(F.concat("leaf", "after"))).alias("leaf"))
        roots.append(nodes.where("n = 1"))
        size = -(-size // fan_out)
    proofs = leaves.limit(0).select(*_NODE, F.expr(f"CAST(array() AS {_PROOF})").alias("proof"))
    for level in reversed(levels):
        above = proofs.select("group", F.col("at").alias("parent"), F.col("proof").alias("rest"))
        own = F.array(F.struct("before", "after"))
        proofs = (level.withColumn("parent", F.floor(F.col("at") / fan_out)).join(above, ["group", "parent"], "left")
                  .select(*_NODE, _joined(own, F.col("rest")).alias("proof")).transform(_saved))
    return reduce(DataFrame.unionByName, roots).select("group", "leaf"), proofs


def _joined(*proofs: Column) -> Column:
    """Proofs one after the other; a node that is its group's root has none."""
    return F.concat(*[F.coalesce(p, F.expr(f"CAST(array() AS {_PROOF})")) for p in proofs])


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id",
                fan_out: int = FAN_OUT) -> DataFrame:
    """``rows`` with the digest of their group (``subroot``), that of the whole
    dataset (``root``) and their ``proof``, an array of the digests before and
    after the row's ancestor on each level.

    ``leaf`` holds the rows' digests.  Groups are in byte order, a null one
    first; rows of a group are in order of ``order``, null first, and of their digest where
    that is equal, so repeated rows are leaves of their own.  Columns of ``rows`` that have the
    name of a new one are replaced.  An empty table has no root.
    """
    new = ["subroot", "root", "proof"]
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in new]
    # A null group sorts first and joins like any other.
    name = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = _placed(rows.select(name.alias("group"), F.col(order).alias("key"), F.col(leaf).alias("leaf"),
                                 F.struct(*kept).alias("kept"))).transform(_saved)
    roots, proofs = _tree(leaves, fan_out)
    subroots = _placed(roots.select(F.lit("").alias("group"), F.col("group").alias("key"), "leaf")).transform(_saved)
    root, upper = _tree(subroots, fan_out)
    groups = (subroots.join(upper, _NODE, "left").join(root.withColumnRenamed("leaf", "root"), "group")
              .select(F.col("key").alias("group"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("upper")))
    return (leaves.select(*_NODE, "kept").join(proofs, _NODE, "left").join(groups, "group")
            .select("kept.*", "subroot", "root", _joined(F.col("proof"), F.col("upper")).alias("proof")))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, subroot, root and digest of the proof of every document, and what
    root results if every second document (by the CRC-32 of its id) loses its line feeds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digest = lambda text: leaf_digest(*[text if c == "text" else F.col(c) for c in COLUMNS])
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaf = digest(F.col("text"))
    stripped = F.when(tampered & F.contains("text", F.lit("\n")), digest(F.replace("text", F.lit("\n"), F.lit(""))))
    proven = with_proofs(docs.select("doc_id", "source", leaf.alias("leaf"), F.coalesce(stripped, leaf).alias("found")))
    siblings = F.aggregate("proof", F.lit(b""), lambda all, step: F.concat(all, step["before"], step["after"]))
    return proven.withColumn("folded", root_from(F.col("found"), F.col("proof"))).select(
        "doc_id", *[hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(hex_text(siblings), 256).alias("proof_sha256"), hex_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"))
