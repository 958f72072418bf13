SELECT DISTINCT start_lsn, seq_val,
  CASE op_code WHEN 1 THEN 'DELETE' WHEN 2 THEN 'INSERT' ELSE 'UPDATE_AFTER' END AS op_name,
  flight_id, flight_year, flight_month, flight_date, carrier_code, origin_airport_id, origin_code,
  origin_city, dest_airport_id, dest_code, dest_city, dep_time, dep_delay, arr_time, arr_delay,
  cancelled, cancellation_code, diverted, distance_miles
FROM flight_changes
WHERE op_code IN (1, 2, 4) AND start_lsn
  BETWEEN (SELECT min(start_lsn) FROM flight_changes WHERE committed_at >= TIMESTAMP '2025-01-27')
  AND (SELECT max(start_lsn) FROM flight_changes WHERE committed_at < TIMESTAMP '2025-02-03')
