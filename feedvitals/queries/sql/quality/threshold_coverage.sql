WITH names AS (
    SELECT feed_type AS name FROM audit_records WHERE feed_type IS NOT NULL
    UNION SELECT feed_type FROM feed_registry
    UNION SELECT feed_type FROM feed_thresholds
),
described AS (
    SELECT name,
        (SELECT count(*) FROM audit_records WHERE feed_type = name) AS record_count,
        name IN (SELECT feed_type FROM feed_registry) AS registered,
        (SELECT count(*) FROM feed_thresholds WHERE lower(trim(feed_type, ' ')) = lower(trim(name, ' ')))
            AS loose_matches
    FROM names
)
SELECT name AS feed_type, record_count, registered, loose_matches,
    CASE WHEN loose_matches = 0 THEN 'no_limits'
        WHEN loose_matches > 1 THEN 'colliding_limits'
        WHEN exact.feed_type IS NULL THEN 'spelling_differs'
        WHEN list_count([max_ingestion_staleness_s, max_source_staleness_s, max_ingestion_lag_s]) < 3 THEN 'null_limit'
        WHEN record_count = 0 THEN 'no_records'
        WHEN NOT registered THEN 'not_registered'
        ELSE 'ok'
    END AS finding
FROM described LEFT JOIN feed_thresholds AS exact ON exact.feed_type = name
