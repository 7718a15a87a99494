"""Web server access-log analytics on Spark: daily top visitors and URLs, and supporting jobs."""
