"""Data quality reports and assertions that fail a job when a check does not pass."""
