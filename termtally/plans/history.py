"""What was known when: totals as of the months in which lines arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import compacted
from termtally.functions.times import utc_month
from termtally.operators.asof import totals_as_of
from termtally.operators.filters import located_sections
from termtally.plans import duckdb_rules as q
from termtally.session import ensure_checkpoint_dir
from termtally.sources import exports, tables


def enrollment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course's total enrollment as known at the end of every month in
    which lines of its semester arrived."""
    records = exports.class_records(tables.class_lines(spark, data_dir), ("received_at",))
    monthly = (located_sections(records)
               .select(compacted("semester").alias("semester"), compacted("course").alias("course"),
                       utc_month("received_at").alias("month"), F.col("enrolled").cast("long").alias("total_enrolled"))
               .where(F.col("total_enrolled").isNotNull())
               .groupBy("semester", "course", "month").agg(F.sum("total_enrolled").alias("total_enrolled")))
    # Totals and months both come from these sums; saved once, the lines are parsed once.
    ensure_checkpoint_dir(spark)
    return (totals_as_of(monthly.checkpoint(), ["semester"], ["course"], "month", "total_enrolled")
            .select("semester", "course", "month", "total_enrolled"))


_RECEIVED = (
    f"SELECT {q.compact('semester')} AS semester, {q.compact('course')} AS course, enrolled, "
    "CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS month "
    f"FROM ({q.class_records(extra=', received_at')}) WHERE {q.located('location')} AND enrolled IS NOT NULL")

# Adds up, for every month of a semester, all that had arrived by then.
ENROLLMENT_AS_OF_SQL = (
    f"WITH r AS ({_RECEIVED}) SELECT r.semester, r.course, m.month, CAST(sum(r.enrolled) AS BIGINT) AS total_enrolled "
    "FROM (SELECT DISTINCT semester, month FROM r) m JOIN r ON r.semester = m.semester AND r.month <= m.month "
    "GROUP BY ALL")
