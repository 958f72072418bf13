SELECT source_file, loaded_at, count(*) AS rows_in,
  count(*) FILTER (passes) AS rows_out, count(*) FILTER (NOT passes) AS rows_rejected,
  'SUCCESS' AS run_status, NULL::VARCHAR AS error_message
FROM (
  SELECT *, flight_date IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL
    AND coalesce(cancelled, 0) IN (0, 1) AS passes
  FROM staging_flights
)
GROUP BY ALL
