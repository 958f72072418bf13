"""The curated star schema: insert-only, one fact row per staging row, keys hashed from UTF-16."""
