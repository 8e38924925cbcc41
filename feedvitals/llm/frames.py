"""Skew-resistant DataFrame transformations.

These helpers are intended for an operator's narrow intermediate DataFrames. Column names starting with ``_`` are reserved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from feedvitals.session import materialize_to_parquet

_NUM_SALTS = 512


def with_cumulative_offsets(
    df: DataFrame,
    order: Sequence[Column | str],
    amount: Column | int = 1,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``, the exclusive running sum of ``amount`` within each ``within`` group.

    A plain window function would process a whole group in one task. Instead, rows are range-partitioned,
    each partition is summed independently, and only the partition totals are accumulated across a group.
    Ties in ``order`` are broken arbitrarily.
    """
    partition_key = struct(*within, spark_partition_id().alias("_range"))
    partitioned = df.repartitionByRange(*within, *order)
    # Range boundaries are sampled, so materialize them to give both downstream branches the same partitioning.
    partitioned = materialize_to_parquet(
        partitioned.withColumns(
            {"_stretch": partition_key, "_amount": lit(amount).cast("long")}
        )
    )

    partition_totals = partitioned.groupBy("_stretch").agg(
        F.sum("_amount").alias("_amount")
    )
    group_window = Window.partitionBy(
        col("_stretch").withField("_range", lit(0))
    ).orderBy("_stretch._range")
    partition_offsets = partition_totals.select(
        "_stretch", _exclusive_running_sum(group_window).alias("_start")
    )
    local_offsets = partitioned.withColumn(
        "_inside",
        _exclusive_running_sum(Window.partitionBy("_stretch").orderBy(*order)),
    )
    return local_offsets.join(partition_offsets, "_stretch").select(
        *df.columns, (col("_start") + col("_inside")).alias("offset")
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup_df``, which must be unique on ``key``, salting the join key with a hash of ``spread_by``.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def join_with_row_numbers(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join ``lookup_df``, which must be unique on ``key``, and add ``copy``, a 0-based row number per key, in one shuffle."""
    # Structs read back from Parquet have nullable fields. Cast first, as a cast inside the join would add a second shuffle.
    aligned = df.withColumn(key, col(key).cast(lookup_df.schema[key].dataType))
    return aligned.join(lookup_df, key).withColumn(
        "copy", row_number().over(Window.partitionBy(key).orderBy(key)) - 1
    )


def merge_overlapping_spans(spans: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """Merge each document's overlapping or adjacent half-open ranges (``start``, ``stop``) into a sorted ``spans`` array."""
    span_window = Window.partitionBy(*doc_keys).orderBy("start", "stop")
    running_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_bounds = spans.withColumns(
        {
            "_reach": running_max_stop,
            "_next": lead("start").over(span_window),
            "_first": first("start").over(span_window),
        }
    )
    # Keep only the last span of each island. An island starts at the span that follows the previous island's last span.
    island_ends = with_bounds.where(
        col("_next").isNull() | (col("_next") > col("_reach"))
    )
    island_start = coalesce(lag("_next").over(span_window), "_first")
    merged = island_ends.select(
        *doc_keys,
        struct(island_start.alias("start"), col("_reach").alias("stop")).alias("_run"),
    )
    return merged.groupBy(*doc_keys).agg(
        sort_array(collect_list("_run")).alias("spans")
    )


def _exclusive_running_sum(window: WindowSpec) -> Column:
    return F.sum("_amount").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("_amount")
