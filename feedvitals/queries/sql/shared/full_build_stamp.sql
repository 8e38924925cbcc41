-- A select list.
TIMESTAMPTZ '2026-03-09 18:00:00+00' AS model_built_ts_utc, 'full' AS dbt_invocation_id
