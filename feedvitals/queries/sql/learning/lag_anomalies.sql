WITH polls AS (FROM (${poll_summary}) WHERE lag_s IS NOT NULL),
training AS (FROM polls WHERE fetch_ts_utc < TIMESTAMP '2026-03-09 00:00:00'),
baselines AS (SELECT feed_type, median(lag_s) AS baseline_lag_s FROM training GROUP BY ALL HAVING count(*) >= 30),
spreads AS (
    SELECT feed_type, baseline_lag_s, greatest(median(abs(lag_s - baseline_lag_s)), 1) AS spread_s
    FROM training JOIN baselines USING (feed_type) GROUP BY ALL
)
SELECT feed_type, fetch_ts_utc, lag_s, baseline_lag_s, spread_s, (lag_s - baseline_lag_s) / spread_s AS score
FROM polls JOIN spreads USING (feed_type)
WHERE fetch_ts_utc >= TIMESTAMP '2026-03-09 00:00:00' AND abs(score) > 6
