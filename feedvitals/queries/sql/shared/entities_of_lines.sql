-- Reads `lines`, shaped like the raw table.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw) AND regexp_matches(raw, '^\s*\{') THEN raw END AS object FROM lines
),
written AS (
    SELECT *,
        CASE WHEN json_type(object, '$.feed_type') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN object ->> '$.feed_type' END AS feed_type,
        CASE WHEN json_type(object, '$.entity_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN object ->> '$.entity_id' END AS entity_id,
        object ->> '$.fetch_ts' AS fetch_ts,
        object ->> '$.source_header_ts' AS header_text,
        CASE WHEN regexp_full_match(header_text, '\d+') THEN TRY_CAST(header_text AS BIGINT) END AS source_header_ts
    FROM objects
)
FROM (${clocks_of_written})
