WITH images AS (
  SELECT DISTINCT start_lsn, seq_val, source_table, flight_id, op_code,
    COLUMNS(* EXCLUDE (start_lsn, seq_val, source_table, flight_id, op_code, committed_at))::VARCHAR
  FROM flight_changes
), fields AS (
  FROM images UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    flight_year, flight_month, flight_date, carrier_code, origin_airport_id, origin_code,
    origin_city, dest_airport_id, dest_code, dest_city, dep_time, dep_delay, arr_time, arr_delay,
    cancelled, cancellation_code, diverted, distance_miles))
)
SELECT source_table, column_name, count(*) AS changed,
  count(*) FILTER (old.text IS NULL) AS filled, count(*) FILTER (new.text IS NULL) AS cleared,
  count(DISTINCT flight_id) AS flights
FROM fields old JOIN fields new USING (start_lsn, seq_val, source_table, flight_id, column_name)
WHERE old.op_code = 3 AND new.op_code = 4 AND old.text IS DISTINCT FROM new.text
GROUP BY ALL
