SELECT quarter(flight_date)::INT AS quarter_no, carrier_type, state_code, count(*) AS flights,
  count(*) FILTER (cancelled = 1) / count(*) AS cancelled_rate,
  count(*) FILTER (arr_delay < 15 AND cancelled = 0) / count(*) AS on_time_rate,
  avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
  sum(distance_miles)::BIGINT AS total_distance
FROM staging_flights f
JOIN carriers c ON c.carrier_code = upper(trim(f.carrier_code, ' '))
JOIN airports ON airport_code = upper(trim(origin_code, ' '))
WHERE year(flight_date) = 2024 AND isodow(flight_date) >= 6
  AND carrier_type IN ('Low-Cost', 'Regional') AND hub_listed
GROUP BY ALL
