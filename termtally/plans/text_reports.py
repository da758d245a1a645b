"""All five reports from text folders, in two steps that can run apart.

``reports_from_text_export`` reads the raw exports as text files and saves each
first level in its text layout, then finishes every report from that text.
``reports_from_saved_text`` starts at the second step, after a stop or on
another machine, and reads nothing but the saved folders.

First-level rows that a text layout cannot hold are saved as Parquet beside the
text and still count in the answers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.plans import report_jobs, resume, stages
from termtally.plans.text_io import busiest_weekdays_lines
from termtally.sources import aggregate_text as text
from termtally.sources import exports


@dataclass(frozen=True)
class Report:
    name: str
    layout: text.Layout
    feed: str
    first_level: Callable[[DataFrame], DataFrame]
    reload: Callable[[DataFrame], DataFrame]
    answer: Callable[[DataFrame], DataFrame]
    lines: Callable[[DataFrame], DataFrame]
    label: str | None
    value: str


REPORTS = (
    Report("popular_course", text.COURSE_TOTALS, exports.CLASS, stages.course_totals, resume.saved_course_totals,
           stages.most_popular, report_jobs.popular_course_lines, "course", "total_enrolled"),
    Report("building_weekdays", text.BUILDING_DAYS, exports.CLASS, stages.building_day_sets,
           resume.saved_building_days, stages.busiest, report_jobs.busiest_buildings_lines, "building", "day_count"),
    Report("fewest_rooms", text.DEPARTMENT_ROOMS, exports.DEPARTMENT, stages.department_room_sets,
           resume.saved_department_rooms, stages.fewest, report_jobs.fewest_rooms_lines, "department", "room_count"),
    Report("capacity_band", text.BUILDING_CAPACITY, exports.CLASS, stages.building_capacity_totals,
           resume.saved_building_capacity, stages.in_band, report_jobs.capacity_band_lines, None, "building_count"),
    Report("busiest_weekdays", text.WEEKDAY_COUNTS, exports.CLASS, stages.weekday_counts,
           resume.saved_weekday_counts, stages.top_weekdays, busiest_weekdays_lines, "day", "meetings"),
)


def _finish(spark: SparkSession, report: Report, first: DataFrame, out: str, suffix: str) -> DataFrame:
    saved = report_jobs.save_report(spark, report.answer(first), report.lines, f"{out}/{report.name}")
    return saved.select(F.lit(report.name + suffix).alias("report"), "semester",
                        F.col(report.label).alias("name") if report.label else F.lit("").alias("name"),
                        F.col(report.value).cast("long").alias("value"))


def _reload(spark: SparkSession, report: Report, saved: str) -> DataFrame:
    return report.reload(text.saved_lines_from_text(spark, f"{saved}/{report.layout.name}", report.layout))


def reports_from_saved_text(spark: SparkSession, saved: str, out: str) -> DataFrame:
    """Finish all reports from the folders ``saved``/<layout> of first-level
    lines.  Lines of one key are partial results; unusable lines are skipped.

    Writes one text line per semester and report below ``out``, which must not
    hold any yet, and returns (report, semester, name, value)."""
    return reduce(DataFrame.unionByName, [
        _finish(spark, report, _reload(spark, report, saved), out, "_resume") for report in REPORTS])


def reports_from_text_export(spark: SparkSession, class_export: str, department_export: str, saved: str,
                             out: str) -> DataFrame:
    """Run all reports over two folders of export files.

    First levels go to ``saved``, reports to ``out``; neither may hold any yet.
    Returns (report, semester, name, value)."""
    parse = {exports.CLASS: (exports.class_records, class_export),
             exports.DEPARTMENT: (exports.department_records, department_export)}
    records = {feed: report_jobs.save_table(spark, scan(exports.lines_from_text(spark, path)),
                                            f"{saved}/{feed}_records.parquet")
               for feed, (scan, path) in parse.items()}
    answers = []
    for report in REPORTS:
        aside = f"{saved}/{report.layout.name}_rejected"
        text.write_aggregate_setting_aside(report.first_level(records[report.feed]),
                                           f"{saved}/{report.layout.name}", aside, report.layout)
        first = _reload(spark, report, saved)
        first = first.unionByName(spark.read.parquet(aside).select(first.columns))
        answers.append(_finish(spark, report, first, out, "_report"))
    return reduce(DataFrame.unionByName, answers)
