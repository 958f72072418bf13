"""Source file ingestion and data quality checks."""
