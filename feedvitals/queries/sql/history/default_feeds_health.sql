WITH feed_thresholds (feed_type, max_ingestion_staleness_s, max_source_staleness_s, max_ingestion_lag_s) AS (
    -- The built-in feeds and their limits.
    VALUES ('vehicles', 180, 300, 30), ('trips', 180, 300, 30), ('alerts', 300, 900, 120)
),
feed_registry AS (SELECT feed_type FROM feed_thresholds)
FROM (${health_5m_dense})
