-- A select list, over dense health.
count(*) AS bucket_count,
avg(seconds_since_last_fetch) AS avg_pipeline_freshness_s,
avg(seconds_ingestion_lag) AS avg_ingestion_lag_s,
quantile_cont(seconds_ingestion_lag, 0.95) AS p95_ingestion_lag_s,
sum((health_status = 'FAIL')::INT)::BIGINT AS fail_buckets,
sum((health_status = 'WARN')::INT)::BIGINT AS warn_buckets
