"""Run all five reports over both exports in one go.

Each export is parsed once into a typed Parquet record table, so the four
class reports read a pruned columnar table instead of re-parsing the raw
text four times.  The record tables keep every line as the reports define
them (twice-loaded lines stay twice).  Everything is written below one
output folder: ``class_records.parquet``, ``department_records.parquet``,
and for each report ``<report>/first_level(.parquet)``, ``<report>/report``
and any ``*_rejected`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.plans import report_jobs
from termtally.session import new_work_dir
from termtally.sources import exports, tables

REPORTS = ("popular_course", "building_weekdays", "fewest_rooms", "capacity_band",
           "busiest_weekdays")


def report_suite_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Land both exports, run the five reports, and return every final report
    line as (report, line)."""
    out = out or new_work_dir(spark, "report_suite")
    records = report_jobs.save_table(
        spark, exports.class_records(tables.class_lines(spark, data_dir)),
        f"{out}/class_records.parquet")
    dept = report_jobs.save_table(
        spark, exports.department_records(tables.department_lines(spark, data_dir)),
        f"{out}/department_records.parquet")
    report_jobs.run_popular_course(spark, records, f"{out}/popular_course")
    report_jobs.run_building_weekdays(spark, records, f"{out}/building_weekdays")
    report_jobs.run_fewest_rooms(spark, dept, f"{out}/fewest_rooms")
    report_jobs.run_capacity_band(spark, records, f"{out}/capacity_band")
    report_jobs.run_busiest_weekdays(spark, records, f"{out}/busiest_weekdays")
    result = None
    for name in REPORTS:
        lines = (spark.read.text(f"{out}/{name}/report")
                 .select(F.lit(name).alias("report"), F.col("value").alias("line")))
        result = lines if result is None else result.unionByName(lines)
    return result
