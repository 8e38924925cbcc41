-- Reads `canonical` and the one-row `run`.
WITH entities AS (FROM canonical JOIN run ON load_ts < model_built_ts_utc)
FROM (${facts_of_entities}), run
