FROM feed_thresholds WHERE feed_type IN (SELECT feed_type FROM feed_registry)
