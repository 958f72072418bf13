SELECT flight_date, carrier_code, origin_code, dest_code, dep_time, count(*) AS copies,
  count(DISTINCT
    (dep_delay, arr_time, arr_delay, cancelled, cancellation_code, diverted, distance_miles)
  ) AS variants,
  count(DISTINCT loaded_at) AS loads,
  last(flight_id ORDER BY loaded_at, flight_id) AS kept_flight_id,
  CASE WHEN dep_time IS NULL THEN 'NO_DEP_TIME' WHEN variants = 1 THEN 'REPEAT'
    ELSE 'CORRECTION' END AS collision_kind
FROM staging_flights
GROUP BY flight_date, carrier_code, origin_code, dest_code, dep_time
HAVING copies > 1
