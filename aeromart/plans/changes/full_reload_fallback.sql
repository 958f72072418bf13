SELECT * EXCLUDE (loaded_at, source_file) FROM staging_flights
