SELECT
  sha256(concat_ws('|', flight_date, carrier_code, origin_code, dest_code, dep_time)) AS flight_hk,
  strftime(flight_date, '%Y%m%d')::INT AS date_key, flight_id, start_lsn, dep_delay, arr_delay,
  coalesce(cancelled, 0) AS cancelled, coalesce(diverted, 0) AS diverted, distance_miles,
  coalesce(arr_delay < 15 AND cancelled = 0, false)::INT AS is_on_time
FROM (FROM staging_flights UNION ALL BY NAME FROM flight_changes WHERE op_code IN (2, 4))
WHERE flight_date IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL
  AND coalesce(cancelled, 0) IN (0, 1)
QUALIFY row_number() OVER (
  PARTITION BY flight_hk
  ORDER BY start_lsn DESC NULLS LAST, seq_val DESC, op_code DESC, loaded_at DESC, flight_id DESC
) = 1
