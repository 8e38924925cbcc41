WITH health AS (SELECT *, strftime(bucket_start_utc, '%H:%M') AS clock FROM (${health_5m_dense})),
kept AS (
    SELECT '07:00-10:00' AS excluded_span, * FROM health WHERE clock < '07:00' OR clock >= '10:00'
    UNION ALL SELECT '23:00-02:30', * FROM health WHERE clock >= '02:30' AND clock < '23:00'
)
SELECT excluded_span, feed_type, ${six_metrics} FROM kept GROUP BY ALL
