SELECT filename,
    count(*) AS row_count,
    count(DISTINCT load_ts) AS loads,
    count(*) - count(DISTINCT file_row_number) AS repeated_rows,
    greatest(max(file_row_number), 0) - count(DISTINCT file_row_number) FILTER (file_row_number >= 1) AS missing_rows,
    count(*) FILTER (
        filename <> 'jsonl/' || feed_type || strftime(fetch_ts_utc, '/dt=%Y-%m-%d/')
            || feed_type || strftime(fetch_ts_utc, '_%Y-%m-%dT%H:%M:%SZ.jsonl')
    ) AS misfiled_rows
FROM (${canonical_entities})
GROUP BY filename
HAVING repeated_rows > 0 OR missing_rows > 0 OR misfiled_rows > 0
