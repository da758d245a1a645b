"""Per-group selection: argmax, extremes with ties, top-k and dense ranks.

Rank filters (``row_number() <= k``) are planned by Spark
with a partial ``WindowGroupLimit`` before the shuffle, so each input
partition sends at most k rows per group to the final window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def argmax_per_group(df: DataFrame, by: str | Sequence[str], label: str,
                     measure: str) -> DataFrame:
    """One row per group: the label with the largest measure, the smallest
    label on ties.  When the largest measure is not positive the row is
    ``('', 0)``."""
    by = _names(by)
    w = Window.partitionBy(*by).orderBy(F.desc(measure), F.asc(label))
    top = (df.withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") == 1))
    positive = F.col(measure) > 0
    return top.select(*by,
                      F.when(positive, F.col(label)).otherwise(F.lit("")).alias(label),
                      F.when(positive, F.col(measure)).otherwise(F.lit(0)).cast("long").alias(measure))


def _at_extreme(df: DataFrame, by: str | Sequence[str], measure: str,
                extreme: Callable[[str], Column]) -> DataFrame:
    """The extreme of each group is one small row, joined back to ``df``: tied
    rows stay spread over tasks, however many there are."""
    by = _names(by)
    best = df.groupBy(*by).agg(extreme(measure).alias("_best")).select(
        "_best", *[F.col(name).alias(f"_by_{name}") for name in by])
    same = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"_by_{name}")) for name in by])
    return df.join(best, same & (F.col(measure) == F.col("_best"))).select(*df.columns)


def max_with_ties(df: DataFrame, by: str | Sequence[str], measure: str) -> DataFrame:
    """Every row at its group's largest measure."""
    return _at_extreme(df, by, measure, F.max)


def min_with_ties(df: DataFrame, by: str | Sequence[str], measure: str) -> DataFrame:
    """Every row at its group's smallest measure."""
    return _at_extreme(df, by, measure, F.min)


def top_k_per_group(df: DataFrame, by: str | Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank", rank_type: str = "long") -> DataFrame:
    """The first k rows of each group under ``order`` (a total order), with
    their 1-based rank."""
    w = Window.partitionBy(*_names(by)).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k)
              .withColumn(rank_col, F.col(rank_col).cast(rank_type)))


def sort_within(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Order rows by a text key inside each partition (no global sort)."""
    return df.sortWithinPartitions(*_names(key))


def dense_rank_per_group(df: DataFrame, by: str | Sequence[str], measure: str,
                         rank_col: str = "rank", ascending: bool = True) -> DataFrame:
    """Dense rank of ``measure`` within each group, without a window over the
    whole group: the distinct (group, measure) levels are ranked, which is a
    table of at most (groups x distinct values) rows, and joined back."""
    by = _names(by)
    order = F.asc(measure) if ascending else F.desc(measure)
    levels = (df.select(*by, measure).distinct()
                .withColumn(rank_col, F.row_number().over(
                    Window.partitionBy(*by).orderBy(order)).cast("int")))
    return df.join(levels, on=[*by, measure], how="inner")
