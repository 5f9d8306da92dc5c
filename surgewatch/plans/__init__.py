"""End-to-end jobs. Each takes a session and a folder holding one Parquet table
per name (``access_log``, ``event_lines``, ``topic_records``, ``metrics_log``,
``presets``, ``burst_drills``) and returns a DataFrame."""
