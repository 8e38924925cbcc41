WITH lines AS (FROM raw_entities)
SELECT raw, load_ts, filename, file_row_number,
    CASE WHEN object IS NULL THEN 'not_json_object'
        WHEN feed_type IS NULL THEN 'no_feed'
        WHEN fetch_ts_utc IS NULL THEN 'bad_fetch_ts'
        WHEN header_text IS NOT NULL AND source_header_ts_utc IS NULL THEN 'bad_header_ts'
    END AS reason
FROM (${entities_of_lines})
WHERE reason IS NOT NULL
