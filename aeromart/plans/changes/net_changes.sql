WITH ordered AS (
  SELECT *, row_number() OVER history AS position,
    count(*) OVER (PARTITION BY flight_id) AS changes,
    first_value(op_code) OVER history <> 2 AS existed
  FROM (SELECT DISTINCT * FROM flight_changes WHERE op_code IN (1, 2, 4))
  WINDOW history AS (PARTITION BY flight_id ORDER BY start_lsn, seq_val, op_code)
)
SELECT flight_id,
  CASE WHEN op_code = 1 THEN 'DELETE' WHEN existed THEN 'UPDATE' ELSE 'INSERT' END AS net_op,
  changes, start_lsn, seq_val,
  flight_year, flight_month, flight_date, carrier_code, origin_airport_id, origin_code,
  origin_city, dest_airport_id, dest_code, dest_city, dep_time, dep_delay, arr_time, arr_delay,
  cancelled, cancellation_code, diverted, distance_miles
FROM ordered WHERE position = changes AND (existed OR op_code <> 1)
