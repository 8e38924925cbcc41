"""Payload-level quality checks that detect problems a fresh header timestamp can hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from feedvitals.functions.clocks import (
    HOUR,
    floor_timestamp,
    parse_epoch_string,
    seconds_between,
)
from feedvitals.functions.parsing import (
    extract_variant_string,
    with_column_evaluated_once,
    with_parsed_json,
)
from feedvitals.functions.shapes import extract_field_paths, mask_json_values
from feedvitals.operators.canonical import filter_with_header, filter_with_poll_key
from feedvitals.session import materialize


def entity_staleness(records: DataFrame, stale_after_s: int = 300) -> DataFrame:
    """Compute how far vehicle and trip update timestamps lag the header timestamp, per feed and hour."""
    schema = "vehicle struct<timestamp: string>, trip_update struct<timestamp: string>"
    parsed = with_parsed_json(
        filter_with_poll_key(filter_with_header(records)), "entity", "payload", schema
    )
    entity_time = coalesce(
        parse_epoch_string(col("entity.vehicle.timestamp")),
        parse_epoch_string(col("entity.trip_update.timestamp")),
    )
    with_age = with_column_evaluated_once(
        parsed, "age_s", seconds_between(entity_time, "source_header_ts_utc")
    )
    return (
        with_age.where(isnotnull("age_s"))
        .groupBy("feed_type", _fetch_hour())
        .agg(
            count("*").alias("record_count"),
            count_if(col("age_s") > stale_after_s).alias("stale_records"),
            avg("age_s").alias("avg_age_s"),
            F.max("age_s").alias("max_age_s"),
        )
    )


def trip_coverage(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Count trips with both a vehicle position and a trip update, or only one, per collector and hour."""
    ddl = "struct<trip: struct<trip_id: variant>>"
    parsed = with_parsed_json(
        filter_with_poll_key(records),
        "entity",
        "payload",
        f"vehicle {ddl}, trip_update {ddl}",
    )

    def trip_ref(message_type: str) -> Column:
        trip_id = extract_variant_string(col(f"entity.{message_type}.trip.trip_id"))
        return struct(trip_id.alias("trip_id"), lit(message_type).alias("message"))

    refs = parsed.select(
        "feed_type",
        _fetch_hour(),
        inline(array(trip_ref("vehicle"), trip_ref("trip_update"))),
    )
    # A trip repeats in every poll within the hour, so deduplicate before the join.
    distinct_refs = refs.where(isnotnull("trip_id")).distinct()
    trips = (
        distinct_refs.join(registry, "feed_type")
        .groupBy("collector_id", "hour_utc", "trip_id")
        .agg(
            bool_or(col("message") == "vehicle").alias("positioned"),
            bool_or(col("message") == "trip_update").alias("updated"),
        )
    )
    return trips.groupBy("collector_id", "hour_utc").agg(
        count_if(col("positioned") & col("updated")).alias("matched_trips"),
        count_if(~col("updated")).alias("position_only"),
        count_if(~col("positioned")).alias("update_only"),
    )


def compute_field_coverage(records: DataFrame) -> DataFrame:
    """Compute the fraction of each feed's records containing each payload field, with first and last seen times."""
    shapes = (
        records.where(isnotnull("feed_type"))
        .groupBy("feed_type", mask_json_values("payload").alias("shape"))
        .agg(
            count("*").alias("records"),
            F.min("fetch_ts_utc").alias("first"),
            F.max("fetch_ts_utc").alias("last"),
        )
    )
    # Append a null sentinel path to every JSON object; its count is the feed's total of valid records.
    paths = array_append(extract_field_paths("shape"), lit(None).cast("string"))
    field_stats = materialize(
        shapes.withColumn("field_path", explode(paths))
        .groupBy("feed_type", "field_path")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    totals = field_stats.where(isnull("field_path")).select(
        "feed_type", col("record_count").alias("total")
    )
    return (
        field_stats.where(isnotnull("field_path"))
        .join(totals, "feed_type")
        .select(
            "feed_type",
            "field_path",
            "record_count",
            (col("record_count") / col("total")).alias("coverage"),
            col("first").alias("first_seen_utc"),
            col("last").alias("last_seen_utc"),
        )
    )


def _fetch_hour() -> Column:
    return floor_timestamp("fetch_ts_utc", HOUR).alias("hour_utc")
