SELECT bucket_start_utc, bucket_end_utc, ${six_metrics} FROM (${health_5m_dense}) GROUP BY ALL
