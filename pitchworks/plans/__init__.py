"""End-to-end pipelines, from raw input files to validated tables."""
