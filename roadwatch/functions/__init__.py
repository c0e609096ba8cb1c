"""Native column expressions and SQL functions shared by batch and streaming jobs."""
