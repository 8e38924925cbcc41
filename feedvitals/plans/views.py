"""Temporary views that SQL users can query by name."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from feedvitals.operators import freshness
from feedvitals.operators.canonical import parse_canonical_entities, stage_entities
from feedvitals.session import materialize


def publish_views(
    raw: DataFrame, limits: DataFrame, now: datetime | None = None
) -> list[str]:
    """Register the session's temporary views and return their names.

    Without ``now``, the views are live and evaluate the feeds at query time. With ``now``, they are a
    point-in-time snapshot, and the per-feed views share a single scan of the raw lines.
    """
    canonical = parse_canonical_entities(raw)
    feed_timestamps = freshness.feed_clocks(canonical)
    if now is not None:
        feed_timestamps = materialize(feed_timestamps)
    views = {
        "v_entities_canonical": canonical,
        "stg_entities_canonical": stage_entities(canonical),
        "v_feed_ingestion_freshness": freshness.compute_ingestion_freshness(
            feed_timestamps, now
        ),
        "v_feed_source_freshness": freshness.compute_source_freshness(
            feed_timestamps, now
        ),
        "v_feed_ingestion_lag": freshness.compute_ingestion_lag(feed_timestamps),
        "v_feed_health_thresholds": limits,
        "v_feed_health_status": freshness.current_health(feed_timestamps, limits, now),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
