"""Raw export lines -> records.

An export is comma-separated text with no header handling and no quoting.
A line is usable only with exactly the feed's number of fields, counted after
trailing commas are removed (so a quoted comma adds a field, an extra
trailing value makes the line too wide, and an empty line has one field).

The input is any DataFrame with the line-table columns ``line_id``,
``source_file``, ``received_at`` and ``line``; it may be a batch scan, a
stream or a text file read with :func:`lines_from_text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import count_of, field, field_count, split_fields

CLASS_WIDTH = 9
DEPARTMENT_WIDTH = 11

# Positions (0-based) of the fields the reports read.
CLASS_FIELDS = {"semester": 1, "location": 2, "days": 3, "course": 6,
                "enrolled": 7, "capacity": 8}
DEPARTMENT_FIELDS = {"semester": 3, "department": 4, "location": 5}
DEPARTMENT_ENROLLED = 10

# The fields that say when and where a section meets.
CLASS_MEETING_FIELDS = {"semester": 1, "location": 2, "days": 3, "start_time": 4, "end_time": 5}
DEPARTMENT_MEETING_FIELDS = {"semester": 3, "location": 5, "days": 6, "start_time": 7, "end_time": 8}

CLASS = "class"
DEPARTMENT = "department"


def with_field_count(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` (int) to every line."""
    return lines.withColumn("field_count", field_count("line"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array of every line, computed once per line.

    The array comes out of a one-row generator rather than a projection:
    Catalyst inlines projected expressions into the filters it pushes below
    them, which would split each line again for every later predicate on a
    field (width, location, counts).  Predicates cannot be pushed below a
    generator's output, so the split runs once.
    """
    return lines.select("*", F.explode(F.array(split_fields("line"))).alias("fields"))


def well_formed_rows(lines: DataFrame, width: int) -> DataFrame:
    """Keep lines of exactly ``width`` fields and add their ``fields`` array."""
    return with_fields(lines).where(F.size("fields") == width)


def class_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Nine-field class lines as records.

    Text fields are returned unchanged; ``enrolled`` and ``capacity`` are
    converted as counts (a trailing carriage return is whitespace there).
    ``keep`` names line-table columns to carry along.
    """
    rows = well_formed_rows(lines, CLASS_WIDTH)
    f = F.col("fields")
    return rows.select(
        *keep,
        field(f, CLASS_FIELDS["semester"]).alias("semester"),
        field(f, CLASS_FIELDS["location"]).alias("location"),
        field(f, CLASS_FIELDS["days"]).alias("days"),
        field(f, CLASS_FIELDS["course"]).alias("course"),
        count_of(field(f, CLASS_FIELDS["enrolled"])).alias("enrolled"),
        count_of(field(f, CLASS_FIELDS["capacity"])).alias("capacity"),
    )


def department_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Eleven-field department lines as records (text unchanged)."""
    rows = well_formed_rows(lines, DEPARTMENT_WIDTH)
    f = F.col("fields")
    return rows.select(
        *keep,
        field(f, DEPARTMENT_FIELDS["semester"]).alias("semester"),
        field(f, DEPARTMENT_FIELDS["department"]).alias("department"),
        field(f, DEPARTMENT_FIELDS["location"]).alias("location"),
    )


def class_meeting_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """When and where each nine-field class line meets (text unchanged)."""
    return _text_fields(well_formed_rows(lines, CLASS_WIDTH), CLASS_MEETING_FIELDS, keep)


def department_meeting_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """When and where each eleven-field department line meets (text unchanged)."""
    return _text_fields(well_formed_rows(lines, DEPARTMENT_WIDTH), DEPARTMENT_MEETING_FIELDS, keep)


def _text_fields(rows: DataFrame, positions: dict[str, int], keep: tuple[str, ...]) -> DataFrame:
    return rows.select(*keep, *[field(F.col("fields"), at).alias(name) for name, at in positions.items()])


def read_class_schedule(lines: DataFrame) -> DataFrame:
    """(line_id, semester, location, days, course, enrolled, capacity) of
    every nine-field line; twice-loaded rows stay twice."""
    return class_records(lines)


def read_department_schedule(lines: DataFrame) -> DataFrame:
    """(line_id, semester, department, location) of every eleven-field line."""
    return department_records(lines)


def malformed_lines(lines: DataFrame, width: int, feed: str) -> DataFrame:
    """Lines whose field count is not ``width``, with that count."""
    return (with_field_count(lines)
            .where(F.col("field_count") != width)
            .select(F.lit(feed).alias("feed"), "line_id", "source_file",
                    "field_count", "line"))


def lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Read export files as line-table rows.

    ``line_id`` is unique per line but only increasing within a file part;
    ``received_at`` is the file's modification time.
    """
    return (spark.read.text(path, lineSep="\n")
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_name").alias("source_file"),
                    F.col("_metadata.file_modification_time").alias("received_at"),
                    F.col("value").alias("line")))


def read_class_schedule_text(spark: SparkSession, path: str) -> DataFrame:
    """Class records straight from export text files (one line per record)."""
    return read_class_schedule(lines_from_text(spark, path))


def read_department_schedule_text(spark: SparkSession, path: str) -> DataFrame:
    """Department records straight from export text files."""
    return read_department_schedule(lines_from_text(spark, path))
