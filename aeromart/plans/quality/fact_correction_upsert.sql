WITH source AS (
  SELECT flight_id, strftime(flight_date, '%Y%m%d')::INT AS date_key,
    carrier_code, origin_code, dest_code, dep_time, arr_time,
    dep_delay, arr_delay, cancelled, diverted, distance_miles
  FROM staging_flights WHERE flight_date IS NOT NULL
), target AS (
  SELECT fact_flight_id, flight_id, date_key,
    carrier_code, origin_code, dest_code, dep_time, arr_time,
    dep_delay, arr_delay, cancelled, diverted, distance_miles
  FROM legacy_flights
)
SELECT t.* REPLACE (
    s.dep_delay AS dep_delay, s.arr_delay AS arr_delay, s.distance_miles AS distance_miles),
  if([s.dep_delay, s.arr_delay, s.distance_miles] IS DISTINCT FROM
    [t.dep_delay, t.arr_delay, t.distance_miles], 'UPDATED', 'UNCHANGED') AS merge_action
FROM target t JOIN source s ON s.flight_id = t.flight_id
UNION ALL SELECT *, 'KEPT' FROM target ANTI JOIN source USING (flight_id)
UNION ALL SELECT NULL, *, 'INSERTED' FROM source ANTI JOIN target USING (flight_id)
