SELECT * EXCLUDE (created_ts_utc) FROM (${health_5m_dense})
