"""Connected components of a bipartite graph by min-label propagation.

Members (departments) link to hubs (a room in a semester).  Two members are
in one component when a path of shared hubs joins them.  The graph is kept
as its member-hub edge list, never as member-member pairs, so a hub used by
thousands of members costs thousands of edges, not millions of pairs.

Each round sends every member's label to its hubs (a hub takes the smallest
label among its members) and back (a member takes the smallest label among
its hubs), then lets every member jump to its label's label (labels are
members, so a chain of labels is shortened by half each round).  A round
is hash aggregations with map-side partial minima, so a hot hub or member is
collapsed before the shuffle, and joins on member ids.  Labels only
decrease; the loop stops when a round changes none.  Every round's labels
are checkpointed to the shared folder, which cuts the lineage so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.session import ensure_checkpoint_dir


def bipartite_components(edges: DataFrame, member: str, hub: list[str]) -> DataFrame:
    """(member, component) where component is the smallest member of the
    component.  ``edges`` holds one row per (member, hub...) link."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select(F.col(member).alias("m"), *[F.col(h) for h in hub]).distinct()
    links = links.checkpoint()
    labels = links.select("m").distinct().withColumn("label", F.col("m")).checkpoint()
    while True:
        hub_labels = (links.join(labels, "m")
                           .groupBy(*hub).agg(F.min("label").alias("hub_label")))
        offered = (links.join(hub_labels, hub)
                        .groupBy("m").agg(F.min("hub_label").alias("offered")))
        stepped = (labels.join(offered, "m", "left")
                         .select("m", F.col("label").alias("_old"),
                                 F.least("label", F.coalesce("offered", "label")).alias("label")))
        parents = stepped.select(F.col("m").alias("label"), F.col("label").alias("_parent"))
        updated = (stepped.join(parents, "label", "left")
                          .select("m", F.least("label", F.coalesce("_parent", "label")).alias("label"),
                                  "_old"))
        updated = updated.withColumn("_changed", F.col("label") < F.col("_old")).drop("_old")
        updated = updated.checkpoint()
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels.select(F.col("m").alias(member), F.col("label").alias("component"))
