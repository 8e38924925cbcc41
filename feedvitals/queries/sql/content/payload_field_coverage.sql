WITH RECURSIVE used AS MATERIALIZED (
    SELECT row_number() OVER () AS id, feed_type, fetch_ts_utc, payload, count(*) OVER (PARTITION BY feed_type) AS total
    FROM (${clocked_records})
    WHERE feed_type IS NOT NULL AND json_valid(payload) AND regexp_matches(payload, '^\s*\{')
),
nodes (id, path, node) AS (
    SELECT id, '', payload::JSON FROM used
    UNION ALL
    SELECT id,
        path || coalesce('.' || unnest(json_keys(node)), ''),
        unnest(if(json_type(node) = 'OBJECT', json_extract(node, '$.*'), json_extract(node, '$[*]')))
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
),
fields AS (
    SELECT DISTINCT id, path[2:] AS field_path FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT feed_type, field_path, count(*) AS record_count, count(*) / any_value(total) AS coverage,
    min(fetch_ts_utc) AS first_seen_utc, max(fetch_ts_utc) AS last_seen_utc
FROM fields JOIN used USING (id)
GROUP BY ALL
