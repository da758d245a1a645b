"""Whether the class and the department export agree on a building's use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import WHITESPACE, building_of, compacted, count_of, field
from termtally.operators.filters import located_sections
from termtally.plans import duckdb_rules as q
from termtally.plans.report_jobs import save_table
from termtally.session import new_work_dir
from termtally.sources import exports, tables

FEEDS = (exports.CLASS, exports.DEPARTMENT)


def building_records(lines: DataFrame, width: int, positions: dict[str, int]) -> DataFrame:
    """Semester, building and enrolled of every different line of ``width``
    fields with a real location and a usable count; ``positions`` numbers the
    fields semester, location and enrolled.

    Equal lines are told apart by their digest, so that little text is shuffled.
    """
    at = {name: field(F.col("fields"), positions[name]) for name in ("semester", "location", "enrolled")}
    records = exports.well_formed_rows(lines, width).select(
        "line", at["semester"].alias("semester"), at["location"].alias("location"),
        count_of(at["enrolled"]).alias("enrolled"))
    return (located_sections(records).where(F.col("enrolled").isNotNull())
            .select(F.unhex(F.md5("line")).alias("line"), compacted("semester").alias("semester"),
                    building_of(F.ltrim("location", F.lit(WHITESPACE))).alias("building"), "enrolled")
            .where(F.col("building") != "").distinct().drop("line"))


def reconcile(classes: DataFrame, departments: DataFrame) -> DataFrame:
    """Sections and enrollment of both feeds side by side, per semester and
    building of either; zero where a feed has no record."""
    both = (classes.withColumn("feed", F.lit(exports.CLASS))
            .unionByName(departments.withColumn("feed", F.lit(exports.DEPARTMENT))))
    own = {feed: F.col("feed") == feed for feed in FEEDS}
    return both.groupBy("semester", "building").agg(
        *[F.count_if(own[feed]).alias(f"{feed}_sections") for feed in FEEDS],
        *[F.sum(F.when(own[feed], F.col("enrolled")).otherwise(0).cast("long")).alias(f"{feed}_enrolled")
          for feed in FEEDS])


def feed_reconciliation_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole job from both raw exports to a comparison of their sections and
    enrollment by building.  Saves it as ``report.parquet`` below ``out``; fails
    if that exists."""
    out = out or new_work_dir(spark, "feed_reconciliation_report")
    classes = building_records(tables.class_lines(spark, data_dir), exports.CLASS_WIDTH, exports.CLASS_FIELDS)
    departments = building_records(tables.department_lines(spark, data_dir), exports.DEPARTMENT_WIDTH,
                                   exports.DEPARTMENT_FIELDS | {"enrolled": exports.DEPARTMENT_ENROLLED})
    return save_table(spark, reconcile(classes, departments), f"{out}/report.parquet")


def _side(table: str, width: int, semester: int, location: int, enrolled: int, counts: str) -> str:
    """One feed's rows for the comparison; fields are numbered from 1."""
    return (f"SELECT {q.compact(f'f[{semester}]')} AS semester, "
            rf"{q.building(f'''regexp_replace(f[{location}], '^[ \t\n\v\f\r]+', '')''')} AS building, {counts} "
            f"FROM (SELECT *, {q.count(f'f[{enrolled}]')} AS n FROM ("
            f"SELECT {q.fields('line')} AS f FROM (SELECT DISTINCT line FROM {table}))) "
            f"WHERE len(f) = {width} AND n IS NOT NULL AND {q.located(f'f[{location}]')}")


FEED_RECONCILIATION_REPORT_SQL = (
    "SELECT semester, building, CAST(sum(c) AS BIGINT) AS class_sections, CAST(sum(d) AS BIGINT) AS department_sections, "
    "CAST(sum(c * n) AS BIGINT) AS class_enrolled, CAST(sum(d * n) AS BIGINT) AS department_enrolled FROM ("
    + _side("class_lines", 9, 2, 3, 8, "1 AS c, 0 AS d, CAST(n AS BIGINT) AS n") + " UNION ALL "
    + _side("department_lines", 11, 4, 6, 11, "0 AS c, 1 AS d, CAST(n AS BIGINT) AS n")
    + ") WHERE building <> '' GROUP BY 1, 2")
