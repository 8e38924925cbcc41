"""Data profiling for the full archive: timestamp quality, load delays, lag percentiles and distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_seconds,
    when,
    xxhash64,
)

from feedvitals.functions.clocks import (
    DAY,
    MINUTE,
    date_of,
    utc_to_epoch,
    seconds_between,
)
from feedvitals.operators.canonical import filter_with_header, filter_with_poll_key

# Load delay thresholds: one bucket, one daily run, and the rebuild's full lookback window.
DELAY_THRESHOLDS_S = {"over_5m": 5 * MINUTE, "over_24h": DAY, "over_48h": 2 * DAY}
LAG_PERCENTILES = (50, 95, 99)


def record_lag_seconds() -> Column:
    """Return a record's fetch time minus its header timestamp, in seconds."""
    return seconds_between("source_header_ts_utc", "fetch_ts_utc")


def profile_timestamp_quality(records: DataFrame) -> DataFrame:
    """Count records with missing or unparseable timestamps and measure forward producer clock skew, per feed."""
    lag = F.col("lag_s")
    return (
        records.withColumn("lag_s", record_lag_seconds())
        .groupBy("feed_type")
        .agg(
            count("*").alias("record_count"),
            count_if(isnull("fetch_ts_utc")).alias("no_fetch_time"),
            count_if(isnull("source_header_ts")).alias("header_missing"),
            (count("source_header_ts") - count("source_header_ts_utc")).alias(
                "header_unreadable"
            ),
            count_if(lag < 0).alias("header_ahead"),
            F.max(when(lag < 0, -lag)).alias("max_ahead_s"),
            (count(lag) / count("*")).alias("usable_share"),
        )
    )


def load_delay(records: DataFrame) -> DataFrame:
    """Summarize the delay between fetch and load, per feed and fetch date.

    Percentiles are exact. They are computed from a histogram with one-second bins, whose size is
    independent of the feed's record count.
    """
    delay, weight = F.col("delay_s"), F.col("count")
    histogram = (
        filter_with_poll_key(records)
        .groupBy(
            "feed_type",
            _fetch_date(),
            (unix_seconds("load_ts") - utc_to_epoch("fetch_ts_utc")).alias("delay_s"),
        )
        .count()
    )
    percentiles = F.percentile(delay, [0.5, 0.95], weight)
    return histogram.groupBy("feed_type", "fetch_date").agg(
        F.sum(weight).alias("record_count"),
        percentiles[0].alias("median_delay_s"),
        percentiles[1].alias("p95_delay_s"),
        F.max(delay).alias("max_delay_s"),
        *[
            F.sum(when(delay > limit, weight).otherwise(0)).alias(name)
            for name, limit in DELAY_THRESHOLDS_S.items()
        ],
    )


def approx_lag_percentiles(records: DataFrame, sketch_size: int = 2048) -> DataFrame:
    """Estimate median and tail lag per feed and across all feeds (scope ``all``).

    Only KLL sketches are shuffled, and the overall sketch is merged from the per-feed sketches. Each
    retains about three times ``sketch_size`` values; the default keeps the rank error under 0.2%.
    """
    feed_sketches = (
        filter_with_poll_key(filter_with_header(records))
        .groupBy("feed_type")
        .agg(
            count("*").alias("records"),
            kll_sketch_agg_bigint(record_lag_seconds(), sketch_size).alias("lags"),
        )
    )
    merged = feed_sketches.rollup("feed_type").agg(
        F.sum("records").alias("record_count"),
        kll_merge_agg_bigint("lags", sketch_size).alias("lags"),
    )
    estimates = [
        kll_sketch_get_quantile_bigint("lags", lit(percentile / 100))
        .cast("double")
        .alias(f"p{percentile}_lag_s")
        for percentile in LAG_PERCENTILES
    ]
    scope = when(isnull("feed_type"), "all").otherwise("feed")
    return merged.select(scope.alias("scope"), "feed_type", "record_count", *estimates)


def approx_distinct_entities(records: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct entities and payloads per feed and fetch date, and across all dates (null ``fetch_date``).

    Only HyperLogLog sketches of ``2 ** sketch_bits`` registers are shuffled; the default has a
    standard error under 1%. A feed's overall row is the union of its daily sketches.
    """
    source_cols = {"distinct_entities": "entity_id", "distinct_payloads": "payload"}
    # Hash first to keep rows narrow and to count empty strings, which the sketches would otherwise skip.
    hash_exprs = {
        col: when(isnotnull(col), xxhash64(col)) for col in source_cols.values()
    }
    hashed = (
        filter_with_poll_key(records)
        .withColumns(hash_exprs)
        .select("feed_type", _fetch_date(), *hash_exprs)
    )
    daily_sketches = hashed.groupBy("feed_type", "fetch_date").agg(
        count("*").alias("records"),
        *[hll_sketch_agg(col, sketch_bits).alias(col) for col in source_cols.values()],
    )
    return daily_sketches.groupingSets(
        [["feed_type", "fetch_date"], ["feed_type"]], "feed_type", "fetch_date"
    ).agg(
        F.sum("records").alias("record_count"),
        *[
            hll_sketch_estimate(hll_union_agg(col)).alias(name)
            for name, col in source_cols.items()
        ],
    )


def _fetch_date() -> Column:
    return date_of("fetch_ts_utc").alias("fetch_date")
