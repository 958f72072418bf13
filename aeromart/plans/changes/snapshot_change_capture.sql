WITH old AS (
  SELECT flight_id, carrier_code, origin_code, dest_code, dep_time, arr_time,
    dep_delay, arr_delay, cancelled, diverted, distance_miles
  FROM legacy_flights WHERE flight_id IS NOT NULL
  QUALIFY fact_flight_id = max(fact_flight_id) OVER (PARTITION BY flight_id)
), new AS (
  SELECT flight_id, carrier_code, origin_code, dest_code, dep_time, arr_time,
    dep_delay, arr_delay, cancelled, diverted, distance_miles
  FROM staging_flights
)
SELECT flight_id, if(flight_id IN (SELECT flight_id FROM new), 3, 1) AS op_code, * EXCLUDE flight_id
FROM (FROM old EXCEPT FROM new)
UNION ALL
SELECT flight_id, if(flight_id IN (SELECT flight_id FROM old), 4, 2), * EXCLUDE flight_id
FROM (FROM new EXCEPT FROM old)
