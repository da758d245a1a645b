"""Spans of time: how many are open at once, and which overlap.

A span runs from its start up to, but not including, its end; both are whole
numbers, such as minutes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def open_spans(spans: DataFrame, keys: Sequence[str], start: str, end: str, copies: str) -> DataFrame:
    """Stretches of time with the number of spans open throughout.

    Each span opens ``copies`` times at its start and closes as often at its
    end; a running sum of these steps is the number open.  Steps at the same
    time are added up before they are dealt out by ``keys``, so one window
    partition holds each distinct time once, however many spans there are.
    Gives ``keys``, ``start``, ``end`` and ``open``, without stretches where none is open.
    """
    steps = (spans.select(*keys, F.explode(F.array(
                 F.struct(F.col(start).alias("at"), F.col(copies).alias("step")),
                 F.struct(F.col(end).alias("at"), (-F.col(copies)).alias("step")))).alias("edge"))
             .groupBy(*keys, F.col("edge.at").alias("at")).agg(F.sum("edge.step").alias("step")))
    in_order = Window.partitionBy(*keys).orderBy("at")
    return (steps.select(*keys, F.col("at").alias(start), F.lead("at").over(in_order).alias(end),
                         F.sum("step").over(in_order).alias("open"))
            .where(F.col("open") > 0))


def time_buckets(start: Column | str, end: Column | str, width: int) -> Column:
    """The numbers of all buckets of ``width`` that a span touches.  Two spans
    overlap only if they share a bucket, so an equality join on buckets finds
    all overlaps."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return F.sequence(F.floor(start / width), F.floor((end - 1) / width))


def overlap_bucket(start: Column, other_start: Column, width: int) -> Column:
    """The one bucket in which two overlapping spans are to be paired: where
    the later of them starts."""
    return F.floor(F.greatest(start, other_start) / width)
