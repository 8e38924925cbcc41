"""Gaps-and-islands grouping of consecutive equal values, used for outages, streaks, frozen headers and versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import count_if, lag, struct


def group_consecutive_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> GroupedData:
    """Group each key's rows, sorted by ``order``, into maximal runs with equal ``values``.

    The grouping columns are ``keys``, ``run`` (1-based) and ``values``; comparison is null-safe.
    Requires a single shuffle on ``keys``. Aggregate the input to one row per key and timestamp
    first, so that partition size is bounded by the time range rather than by the data volume.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    value = struct(*values)
    flagged = df.withColumn("starts_run", ~value.eqNullSafe(lag(value).over(window)))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn(
        "run", count_if("starts_run").over(running_window)
    ).groupBy(*keys, "run", *values)
