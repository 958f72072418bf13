WITH events AS (
  SELECT *, 2 AS op_code FROM staging_flights
  UNION ALL BY NAME
  (SELECT * FROM flight_changes WHERE op_code IN (1, 2, 4)
    QUALIFY row_number() OVER (
      PARTITION BY flight_id, start_lsn ORDER BY seq_val DESC, op_code DESC) = 1)
)
SELECT flight_id, (count(*) FILTER (op_code <> 1) OVER history)::INT AS version_no,
  start_lsn AS from_lsn, lead(start_lsn) OVER history AS to_lsn,
  lead(if(op_code = 1, 'DELETE', 'CHANGE')) OVER history AS ended_by,
  flight_date, carrier_code, origin_code, dest_code, dep_time, arr_time,
  dep_delay, arr_delay, cancelled, diverted, distance_miles
FROM events
WINDOW history AS (PARTITION BY flight_id ORDER BY start_lsn NULLS FIRST)
QUALIFY op_code <> 1
