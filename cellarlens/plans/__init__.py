"""Jobs: functions of (spark, base_dir) that load the tables and return a result DataFrame."""
