"""Clusters of departments connected by rooms they shared in a semester."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators.components import bipartite_components
from termtally.plans import duckdb_rules as q
from termtally.plans import stages
from termtally.sources import tables


def room_sharing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(department, component, size): departments linked, directly or through
    others, by using the same room in the same semester; a component is
    named by its smallest department."""
    rows = (stages.department_room_inputs(tables.department_sections(spark, data_dir))
            .where(F.col("semester").isNotNull() & F.col("department").isNotNull()
                   & (F.col("room") != "")))
    labels = bipartite_components(rows, "department", ["semester", "room"])
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("department", "component", "size")


_EDGES = q.department_rooms_input("SELECT * FROM department_sections")

ROOM_SHARING_COMPONENTS_SQL = (
    f"WITH RECURSIVE e AS (SELECT DISTINCT department, semester, room FROM ({_EDGES})), "
    "reach(department, other) AS ("
    "SELECT DISTINCT department, department FROM e "
    "UNION SELECT r.department, e2.department FROM reach r "
    "JOIN e e1 ON e1.department = r.other JOIN e e2 ON e2.semester = e1.semester AND e2.room = e1.room), "
    "comp AS (SELECT department, min(other) AS component FROM reach GROUP BY 1) "
    "SELECT department, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp")
