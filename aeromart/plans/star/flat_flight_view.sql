SELECT flight_id, flight_date, c.carrier_code, c.carrier_name,
  o.airport_code AS origin_code, o.airport_name AS origin_name,
  o.city_name AS origin_city, o.state_code AS origin_state,
  d.airport_code AS dest_code, d.airport_name AS dest_name,
  d.city_name AS dest_city, d.state_code AS dest_state,
  if(dep_time BETWEEN 0 AND 2359 AND dep_time % 100 < 60,
    printf('%02d:%02d:00', dep_time // 100, dep_time % 100), NULL) AS dep_clock,
  if(arr_time BETWEEN 0 AND 2359 AND arr_time % 100 < 60,
    printf('%02d:%02d:00', arr_time // 100, arr_time % 100), NULL) AS arr_clock,
  dep_delay, arr_delay, coalesce(cancelled, 0) AS cancelled, cancellation_code,
  coalesce(diverted, 0) AS diverted, distance_miles,
  (coalesce(arr_delay, 0) < 15 AND coalesce(cancelled, 0) = 0)::INT AS is_on_time
FROM staging_flights s
JOIN carriers c ON c.carrier_code = upper(trim(s.carrier_code, ' '))
JOIN airports o ON o.airport_code = upper(trim(s.origin_code, ' '))
JOIN airports d ON d.airport_code = upper(trim(s.dest_code, ' '))
WHERE year(flight_date) BETWEEN 2020 AND 2030
