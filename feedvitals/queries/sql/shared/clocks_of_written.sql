-- Reads `written`, whose clocks are as the collector wrote them, and adds the three in UTC.
SELECT *,
    CASE WHEN regexp_full_match(
        fetch_ts,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'
    ) THEN TRY_CAST(fetch_ts[1:19] AS TIMESTAMP) - to_minutes(
        CASE WHEN suffix(fetch_ts, 'Z') THEN 0
        ELSE if(fetch_ts[-6] = '-', -1, 1) * (TRY_CAST(fetch_ts[-5:-4] AS INT) * 60 + TRY_CAST(fetch_ts[-2:] AS INT))
        END
    ) END AS fetch_ts_utc,
    CASE WHEN source_header_ts BETWEEN 0 AND 4102444799
        THEN make_timestamp(source_header_ts * 1000000) END AS source_header_ts_utc,
    make_timestamp(epoch_us(load_ts)) AS load_ts_utc
FROM written
