SELECT flight_id, strftime(flight_date, '%Y%m%d')::INT AS date_key,
  carrier_code, origin_code, dest_code, dep_time, arr_time,
  dep_delay, arr_delay, cancelled, diverted, distance_miles
FROM staging_flights ANTI JOIN legacy_flights USING (flight_id)
WHERE flight_date IS NOT NULL
