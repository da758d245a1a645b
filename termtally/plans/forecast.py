"""Forecast each course's 2024 enrollment from its earlier semesters.

The series is the course-total table (compacted semester and title).  A
semester splits into a season (text before the year) and a year (its last
four characters when they are digits).  Two signals are computed for every
(course, season, year) from earlier years only, with windows partitioned by
(course, season), so each window holds one short series:

* ``last_year``  the same season's total one year earlier, 0 if none (the
  baseline forecast);
* ``recent_median``  the median of all earlier totals of that season, which
  damps one-off spikes.

The forecast blends them, ``w * last_year + (1 - w) * recent_median``.  The
weight ``w`` is fitted on all years up to 2023, each from its own history, by grid search on mean absolute error; ties favour the
baseline.  2024 targets are then forecast from history up to 2023, so no
2024 total reaches the fit.  The mean absolute errors of the forecast and of
the baseline, for the fitted year and for 2024, are written beside the
predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.plans import report_jobs, stages
from termtally.session import new_work_dir

FORECAST_YEAR = 2024
LAST_TRAINING_YEAR = 2023
WEIGHTS = [i / 10 for i in range(11)]


def season_year(totals: DataFrame) -> DataFrame:
    sem = F.col("semester")
    tail = F.substring(sem, -4, 4)
    year = F.when((F.length(sem) >= 4) & tail.rlike(r"^[0-9]{4}\z"), tail.cast("int"))
    return (totals.withColumn("year", year)
                  .where(F.col("year").isNotNull())
                  .withColumn("season", F.expr("substring(semester, 1, length(semester) - 4)")))


def with_signals(series: DataFrame) -> DataFrame:
    """Add ``last_year`` and ``recent_median`` from strictly earlier years."""
    w = Window.partitionBy("course", "season").orderBy("year")
    prev_year, prev_total = F.lag("year").over(w), F.lag("total_enrolled").over(w)
    last_year = F.when(prev_year == F.col("year") - 1, prev_total).otherwise(F.lit(0))
    recent = F.percentile(F.col("total_enrolled").cast("double"), F.lit(0.5)).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    return (series.withColumn("last_year", last_year.cast("double"))
                  .withColumn("recent_median", recent))


def blend(weight: float):
    return (F.lit(weight) * F.col("last_year")
            + F.lit(1 - weight) * F.coalesce(F.col("recent_median"), F.col("last_year")))


def fit_weight(signals: DataFrame, year: int = LAST_TRAINING_YEAR) -> tuple[float, dict]:
    """Weight with the least mean absolute error on the totals up to ``year``."""
    actual = F.col("total_enrolled")
    errors = (signals.where(F.col("year") <= year)
                     .agg(*[F.avg(F.abs(actual - blend(w))).alias(f"w{i}")
                            for i, w in enumerate(WEIGHTS)])
                     .first())
    scored = [(errors[f"w{i}"], w) for i, w in enumerate(WEIGHTS) if errors[f"w{i}"] is not None]
    if not scored:
        return 1.0, {}
    best = min(scored, key=lambda s: (s[0], -s[1]))
    return best[1], {w: e for e, w in scored}


def enrollment_forecast(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """(semester, course, predicted) for every 2024 course total; errors of
    the forecast and the baseline are written to ``out/metrics``."""
    out = out or new_work_dir(spark, "enrollment_forecast")
    series = season_year(stages.course_totals(stages.class_section_records(spark, data_dir)))
    signals = report_jobs.save_table(spark, with_signals(series), f"{out}/signals.parquet")
    weight, fit_errors = fit_weight(signals)
    predictions = (signals.where(F.col("year") == FORECAST_YEAR)
                          .select("semester", "course", blend(weight).alias("predicted"),
                                  "last_year", "total_enrolled"))
    actual = F.col("total_enrolled")
    metrics = predictions.agg(
        F.lit(weight).alias("weight"),
        F.lit(fit_errors.get(weight)).cast("double").alias("fit_mae"),
        F.lit(fit_errors.get(1.0)).cast("double").alias("fit_baseline_mae"),
        F.avg(F.abs(actual - F.col("predicted"))).alias("forecast_mae"),
        F.avg(F.abs(actual - F.col("last_year"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("rows"))
    metrics.write.mode("errorifexists").json(f"{out}/metrics")
    return predictions.select("semester", "course", "predicted")
