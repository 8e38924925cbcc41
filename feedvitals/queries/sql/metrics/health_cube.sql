SELECT
    concat_ws(',',
        if(grouping(feed_type) = 0, 'feed_type', NULL),
        if(grouping(health_status) = 0, 'health_status', NULL),
        if(grouping(primary_issue) = 0, 'primary_issue', NULL)
    ) AS grouped_by,
    feed_type, health_status, primary_issue, ${six_metrics}
FROM (${health_5m_dense})
GROUP BY CUBE (feed_type, health_status, primary_issue)
HAVING bucket_count > 0
