SELECT flight_id, date_key, carrier_code, origin_code, dest_code, dep_time, arr_time,
  dep_delay, arr_delay, cancelled, diverted, distance_miles
FROM legacy_flights
EXCEPT
SELECT flight_id, strftime(flight_date, '%Y%m%d')::INT,
  carrier_code, origin_code, dest_code, dep_time, arr_time,
  dep_delay, arr_delay, cancelled, diverted, distance_miles
FROM staging_flights
