"""Audits of the inputs to the health tables: file lineage and manually maintained configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)

from feedvitals.functions.clocks import format_utc_timestamp
from feedvitals.functions.grading import has_missing_threshold
from feedvitals.functions.naming import DEFAULT_PREFIX, normalize_name, object_key
from feedvitals.operators.checks import union_all


def audit_file_lineage(canonical: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return files with duplicate loads, missing rows, or records stored under the wrong object key.

    Row numbers are aggregated into 64-bit bitmap words, so the shuffle carries a few rows per file
    instead of one per line, and a very large file is still distributed across many tasks.
    """
    expected_key = object_key("feed_type", format_utc_timestamp("fetch_ts_utc"), prefix)
    bitmaps = canonical.groupBy(
        "filename", "load_ts", shiftright(col("file_row_number") - 1, 6).alias("word")
    ).agg(
        count("*").alias("rows"),
        bit_or(expr("shiftleft(1L, int((file_row_number - 1) & 63))")).alias("bits"),
        F.max("file_row_number").alias("last_row"),
        count_if(col("filename") != expected_key).alias("misfiled"),
    )
    # The first grouping set merges each bitmap word across loads; the second yields one row per load.
    merged = bitmaps.groupingSets(
        [["filename", "word"], ["filename", "load_ts"]], "filename", "word", "load_ts"
    ).agg(
        F.sum("rows").alias("rows"),
        bit_count(bit_or("bits")).alias("numbers"),
        F.max("last_row").alias("last_row"),
        F.sum("misfiled").alias("misfiled"),
    )
    is_word_group = isnotnull("word")
    row_count = F.sum(when(is_word_group, col("rows")))
    distinct_positive_row_numbers = F.sum(
        when(col("word") >= 0, col("numbers")).otherwise(0)
    )
    file_stats = merged.groupBy("filename").agg(
        row_count.alias("row_count"),
        count("load_ts").alias("loads"),
        (row_count - F.sum(when(is_word_group, col("numbers")))).alias("repeated_rows"),
        (greatest(F.max("last_row"), lit(0)) - distinct_positive_row_numbers).alias(
            "missing_rows"
        ),
        F.sum(when(is_word_group, col("misfiled"))).alias("misfiled_rows"),
    )
    return file_stats.where(
        greatest("repeated_rows", "missing_rows", "misfiled_rows") > 0
    )


def audit_threshold_coverage(
    records: DataFrame, registry: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """For each feed in any input, report the first reason the health model would drop, fail or duplicate it."""
    feed_references = union_all(
        [
            records.groupBy("feed_type").count(),
            registry.select("feed_type", lit(True).alias("listed")),
            thresholds.select(
                "feed_type", has_missing_threshold().alias("lacks_a_limit")
            ),
        ]
    )
    feeds = (
        feed_references.where(isnotnull("feed_type"))
        .groupBy("feed_type")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("record_count"),
            (count("listed") > 0).alias("registered"),
            # Null unless a thresholds row matches this feed name exactly.
            F.max("lacks_a_limit").alias("lacks_a_limit"),
        )
    )
    normalized_name_counts = thresholds.groupBy(
        normalize_name("feed_type").alias("loose_name")
    ).count()
    joined = feeds.join(
        normalized_name_counts, normalize_name("feed_type") == col("loose_name"), "left"
    )
    match_count = coalesce("count", lit(0))
    finding = (
        when(match_count == 0, "no_limits")
        .when(match_count > 1, "colliding_limits")
        .when(isnull("lacks_a_limit"), "spelling_differs")
        .when(col("lacks_a_limit"), "null_limit")
        .when(col("record_count") == 0, "no_records")
        .when(~col("registered"), "not_registered")
        .otherwise("ok")
    )
    return joined.select(
        "feed_type",
        "record_count",
        "registered",
        match_count.alias("loose_matches"),
        finding.alias("finding"),
    )
