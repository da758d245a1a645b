"""Running totals as they stood at given times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_as_of(changes: DataFrame, group: Sequence[str], item: Sequence[str], time: str, amount: str) -> DataFrame:
    """The total of ``amount`` of each item at every time at which its group changed.

    ``changes`` has one row per group, item and time.  Each total holds from
    its own time until the item's next change.  The times of a group are kept
    as one sorted array, joined by group, and each row takes only the times for
    which its total holds, so no other pairs are made.  Distinct times per group
    must be few, such as months.
    """
    keys = [*group, *item]
    history = Window.partitionBy(*keys).orderBy(time)
    held = changes.select(*keys, F.col(time).alias("since"), F.lead(time).over(history).alias("until"),
                          F.sum(amount).over(history).alias(amount))
    times = changes.groupBy(*group).agg(F.array_sort(F.collect_set(time)).alias("times"))
    valid = F.filter("times", lambda t: (t >= F.col("since")) & (F.col("until").isNull() | (t < F.col("until"))))
    return held.join(times, list(group)).select(*keys, F.explode(valid).alias(time), amount)
