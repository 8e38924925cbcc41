-- The compaction report without its count of output files, which depends on how the work was split.
SELECT string_split(filename, '/')[2] AS feed_type,
    regexp_replace(string_split(filename, '/')[3], '^dt=', '') AS dt,
    count(DISTINCT filename) AS source_files,
    count(*) AS line_count,
    sum(strlen(raw))::BIGINT AS line_bytes
FROM (${load_raw_files})
GROUP BY ALL
