"""Group outages that start together on a shared collector or host, so each root cause raises one alert."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lag,
    lit,
    struct,
    when,
)

from feedvitals.functions.clocks import seconds_between
from feedvitals.functions.naming import extract_url_host
from feedvitals.operators.components import with_connected_components
from feedvitals.session import materialize


def group_outages_into_incidents(
    episodes: DataFrame, registry: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Annotate each outage of a registered feed with its incident's first outage, end time and feed count.

    Two outages are linked if they start within ``max_gap`` of each other on the same collector or host,
    and an incident is a connected component of those links. To avoid a pairwise self-join, start times
    are first sessionized per host and per collector. The graph then only needs edges between the few
    host sessions that share a collector session.
    """
    # A feed without a host gets a per-collector placeholder, which adds no links beyond that collector.
    # The slash prevents collisions with real hostnames.
    host = coalesce(
        extract_url_host("url"), concat(lit("/"), col("collector_id").cast("string"))
    )
    feed_hosts = registry.select("feed_type", "collector_id", host.alias("host"))
    outages = materialize(
        episodes.select("feed_type", "start_utc", "end_utc").join(
            feed_hosts, "feed_type"
        )
    )
    sessionized = materialize(
        outages.join(
            _sessionize_outage_starts(outages, "host", max_gap).withColumnRenamed(
                "wave", "node"
            ),
            ["host", "start_utc"],
        )
        .join(
            _sessionize_outage_starts(outages, "collector_id", max_gap),
            ["collector_id", "start_utc"],
        )
        .drop("host", "collector_id")
    )

    representative_nodes = sessionized.groupBy("wave").agg(F.min("node").alias("other"))
    edges = sessionized.join(representative_nodes, "wave").select("node", "other")
    incident_outages = with_connected_components(sessionized, edges).withColumnRenamed(
        "node", "incident"
    )

    incidents = incident_outages.groupBy("incident").agg(
        F.min(struct("start_utc", "feed_type")).alias("first"),
        F.max("end_utc").alias("incident_end_utc"),
        count_distinct("feed_type").alias("incident_feeds"),
    )
    return incident_outages.join(incidents, "incident").select(
        "feed_type",
        "start_utc",
        col("first.start_utc").alias("incident_start_utc"),
        col("first.feed_type").alias("incident_feed"),
        "incident_end_utc",
        "incident_feeds",
    )


def _sessionize_outage_starts(
    outages: DataFrame, key_column: str, max_gap: timedelta
) -> DataFrame:
    """Assign a session ID (``wave``) to each distinct start time per key. A key has at most one start per bucket."""
    key_window = Window.partitionBy(key_column).orderBy("start_utc")
    continues_session = (
        seconds_between(lag("start_utc").over(key_window), "start_utc")
        <= max_gap.total_seconds()
    )
    starts = outages.select(key_column, "start_utc").distinct()
    with_session_start = starts.withColumn(
        "wave_start", when(continues_session, None).otherwise(col("start_utc"))
    )
    session_id = struct(key_column, F.max("wave_start").over(key_window).alias("since"))
    return with_session_start.select(key_column, "start_utc", session_id.alias("wave"))
