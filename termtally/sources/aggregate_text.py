"""Text layouts of saved first-level aggregates and final reports.

A first-level aggregate line is ``key<TAB>value``:

=================  ===========================  =============================
layout             key                          value
=================  ===========================  =============================
course_totals      ``semester_course``          total enrollment, decimal
building_days      ``semester_building``        day letters, week order
department_rooms   ``semester_department``      rooms, each followed by ``/``
building_capacity  ``building/semester``        total capacity, decimal
weekday_counts     ``semester_day``             meetings, decimal
=================  ===========================  =============================

Keys are cut at the delimiter next to the semester (the first ``_`` or the
last ``/``), so entities may hold the delimiter but semesters may not.  The
layouts have no escaping; a value that would make a line ambiguous is either
refused with an error or set aside, never written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.text import count_of
from termtally.operators.aggregates import list_per_group
from termtally.operators.ranking import sort_within

TAB = "\t"
LINE_BREAK = r"[\n\r\x0B\f\x{85}\x{2028}\x{2029}]"


@dataclass(frozen=True)
class Layout:
    name: str
    entity: str          # entity column name in typed rows
    value: str           # value column name in typed rows
    semester_first: bool  # key is semester_entity (else entity/semester)

    @property
    def delimiter(self) -> str:
        return "_" if self.semester_first else "/"


COURSE_TOTALS = Layout("course_totals", "course", "total_enrolled", True)
BUILDING_DAYS = Layout("building_days", "building", "day_set", True)
DEPARTMENT_ROOMS = Layout("department_rooms", "department", "room_set", True)
BUILDING_CAPACITY = Layout("building_capacity", "building", "total_capacity", False)
WEEKDAY_COUNTS = Layout("weekday_counts", "day", "meetings", True)

LAYOUTS = {layout.name: layout for layout in
           (COURSE_TOTALS, BUILDING_DAYS, DEPARTMENT_ROOMS, BUILDING_CAPACITY, WEEKDAY_COUNTS)}


# ---- reading ------------------------------------------------------------------

def read_aggregate(saved: DataFrame) -> DataFrame:
    """Split saved lines into (line_id, layout, semester, entity, value).

    Lines without a tab, or whose key lacks the layout's delimiter, are
    skipped; text is kept as it is.
    """
    line = F.col("line")
    tab_at = F.instr(line, TAB)
    key = F.substring_index(line, TAB, 1)
    value = F.substr(line, tab_at + 1)
    rows = (saved.where(tab_at > 0)
                 .select("line_id", "layout", key.alias("key"), value.alias("value")))
    under = F.instr("key", "_")
    semester_last = F.substring_index("key", "/", -1)
    by_slash = F.col("layout") == BUILDING_CAPACITY.name
    semester = F.when(by_slash, semester_last).otherwise(F.substring_index("key", "_", 1))
    before_last_slash = F.substr("key", F.lit(1), F.length("key") - F.length(semester_last) - 1)
    entity = F.when(by_slash, before_last_slash).otherwise(F.substr("key", under + 1))
    usable = F.when(by_slash, F.instr("key", "/") > 0).otherwise(under > 0)
    return (rows.where(usable)
                .select("line_id", "layout", semester.alias("semester"),
                        entity.alias("entity"), "value"))


def saved_lines_from_text(spark, path: str, layout: Layout) -> DataFrame:
    """Text files written by :func:`write_aggregate` as saved-aggregate rows
    (``line_id``, ``layout``, ``line``), ready for :func:`read_aggregate` or
    the resume jobs."""
    return spark.read.text(path, lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(layout.name).alias("layout"), F.col("value").alias("line"))


def read_aggregate_file(spark, path: str, layout: Layout) -> DataFrame:
    """Parse first-level aggregate text files of one layout into
    (line_id, layout, semester, entity, value)."""
    return read_aggregate(saved_lines_from_text(spark, path, layout))


def saved_layout(saved: DataFrame, layout: Layout) -> DataFrame:
    """Parsed lines of one layout."""
    return read_aggregate(saved.where(F.col("layout") == layout.name))


def saved_counts(saved: DataFrame, layout: Layout) -> DataFrame:
    """(semester, entity, total) of a counted layout, partial lines summed;
    lines whose value is not a count are skipped."""
    return (saved_layout(saved, layout)
            .select("semester", "entity", count_of("value").alias("v"))
            .where(F.col("v").isNotNull())
            .groupBy("semester", "entity")
            .agg(F.sum(F.col("v").cast("long")).alias("total")))


# ---- writing ------------------------------------------------------------------

def _has_break(c: Column) -> Column:
    return c.rlike(LINE_BREAK) | F.contains(c, F.lit(TAB))


def aggregate_lines(df: DataFrame, layout: Layout) -> DataFrame:
    """Format typed first-level rows as ``line`` plus ``problem`` (null when
    the line can be read back exactly, else why it cannot)."""
    sem, ent, val = F.col("semester"), F.col(layout.entity), F.col(layout.value)
    if layout is BUILDING_DAYS:
        text_value = F.array_join(val, "")
        value_problem = F.exists(val, lambda d: _has_break(d))
    elif layout is DEPARTMENT_ROOMS:
        text_value = F.concat(F.array_join(val, "/"), F.lit("/"))
        value_problem = F.exists(val, lambda r: _has_break(r) | F.contains(r, F.lit("/")) | (r == ""))
    else:
        text_value = val.cast("string")
        value_problem = F.lit(False)
    if layout.semester_first:
        key = F.concat_ws("_", sem, ent)
    else:
        key = F.concat_ws("/", ent, sem)
    # The reports made from these lines set entities apart by these characters.
    entity_problem = F.lit(False)
    if layout in (BUILDING_DAYS, DEPARTMENT_ROOMS):
        entity_problem = ent.rlike("[|]" if layout is BUILDING_DAYS else "[|_]")
    problem = (F.when(sem.isNull() | ent.isNull() | val.isNull(), F.lit("null key or value"))
                .when(_has_break(sem) | _has_break(ent), F.lit("tab or line break in key"))
                .when(F.contains(sem, F.lit(layout.delimiter)),
                      F.lit(f"semester holds '{layout.delimiter}'"))
                .when(entity_problem, F.lit("entity holds a delimiter of the report"))
                .when(value_problem, F.lit("value holds a delimiter, tab or line break")))
    return df.select(F.concat(key, F.lit(TAB), text_value).alias("line"),
                     problem.alias("problem"), *df.columns)


def refuse_problems(lines: DataFrame, what: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep ``line`` (and ``keep``); any row with a problem fails the job
    when written."""
    return lines.select(
        *keep,
        F.when(F.col("problem").isNotNull(),
               F.raise_error(F.concat(F.lit(f"refusing to write an ambiguous {what} line: "),
                                      F.col("problem"), F.lit(": "),
                                      F.coalesce(F.col("line"), F.lit("<null>")))))
         .otherwise(F.col("line")).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a ``line`` column as text; an existing path is an error."""
    lines.select("line").write.mode("errorifexists").text(path)


def write_aggregate(df: DataFrame, path: str, layout: Layout) -> None:
    """Save typed first-level rows in ``layout``; an ambiguous line fails the job."""
    write_lines(refuse_problems(aggregate_lines(df, layout), layout.name), path)


def write_aggregate_setting_aside(df: DataFrame, path: str, rejected_path: str,
                                  layout: Layout) -> None:
    """Save the lines that can be read back exactly as text at ``path``, and
    the typed rows that cannot (with the reason) as Parquet at
    ``rejected_path``, so no row is lost."""
    lines = aggregate_lines(df, layout)
    if layout not in (BUILDING_DAYS, DEPARTMENT_ROOMS):
        unread = F.when(count_of(F.col(layout.value).cast("string")).isNull(), F.lit("total exceeds a count"))
        lines = lines.withColumn("problem", F.coalesce("problem", unread))
    write_lines(lines.where(F.col("problem").isNull()), path)
    (lines.where(F.col("problem").isNotNull()).drop("line")
          .write.mode("errorifexists").parquet(rejected_path))


# ---- report lines -------------------------------------------------------------

def _report_problem(*cols: Column) -> Column:
    bad = F.lit(False)
    for c in cols:
        bad = bad | _has_break(c) | F.contains(c, F.lit("|"))
    return bad


def report_lines(entries: DataFrame, order: list[Column], entry: Column,
                 check: list[Column], trailing: bool = False) -> DataFrame:
    """One line per semester: ``semester<TAB>e1|e2|...`` with entries in
    ``order``.  ``problem`` flags a value holding a tab, '|' or line break.

    Each semester's entries are gathered in one row; they are the winners
    of a report (a handful per semester), not raw data.
    """
    listed = list_per_group(entries, "semester", entry, order, "|", trailing, "_joined")
    flagged = (entries.groupBy("semester")
                      .agg(F.max(_report_problem(*check)).alias("_bad")))
    bad = F.col("_bad") | _report_problem(F.col("semester"))
    return listed.join(flagged, "semester").select(
        "semester",
        F.concat(F.col("semester"), F.lit(TAB), F.col("_joined")).alias("line"),
        F.when(bad, F.lit("value holds a tab, '|' or line break")).alias("problem"))


def _one_sorted_part(lines: DataFrame) -> DataFrame:
    """All report lines in one partition, sorted by the semester's bytes.

    A report has one line per semester, so gathering it in one task is
    bounded by the number of semesters; it avoids the sampling pass of a
    global range sort.
    """
    return sort_within(lines.repartition(1), "semester")


def write_report_lines(lines: DataFrame, path: str) -> None:
    """Write report lines ordered by the bytes of the semester into one file.

    A report has one line per semester, so the single ordered file stays
    small whatever the input size.
    """
    write_lines(_one_sorted_part(refuse_problems(lines, "report", keep=("semester",))), path)


def write_report_setting_aside(lines: DataFrame, path: str, rejected_path: str) -> None:
    """Write the report lines that can be read back exactly, in semester byte
    order, and set the others aside as Parquet with the reason."""
    write_lines(_one_sorted_part(lines.where(F.col("problem").isNull())), path)
    (lines.where(F.col("problem").isNotNull())
          .write.mode("errorifexists").parquet(rejected_path))
