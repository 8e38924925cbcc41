WITH measured AS (FROM (${snapshot_of_entities}) JOIN feed_thresholds USING (feed_type))
SELECT * REPLACE (coalesce(primary_issue, 'none') AS primary_issue) FROM (${grades_of_measured})
