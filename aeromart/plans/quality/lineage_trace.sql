SELECT fact_flight_id, f.flight_id, f.run_id, s.loaded_at AS staged_at, job_name,
  started_at AS run_started_at, coalesce(s.source_file, r.source_file) AS source_file,
  CASE
    WHEN s.flight_id IS NOT NULL THEN if(r.run_id IS NULL, 'NO_RUN', 'COMPLETE')
    ELSE if(r.run_id IS NULL, 'UNTRACED', 'NO_STAGING')
  END AS trace_status
FROM legacy_flights f
LEFT JOIN staging_flights s ON s.flight_id = f.flight_id
LEFT JOIN run_log r ON r.run_id = f.run_id
