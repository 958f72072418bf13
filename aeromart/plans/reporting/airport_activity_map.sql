SELECT upper(trim(origin_code, ' ')) AS airport_code, airport_name, state_code, latitude, longitude,
  coalesce(hub_listed, false) AS is_hub, count(*) AS flights, avg(dep_delay) AS avg_dep_delay,
  count(*) FILTER (arr_delay < 15 AND cancelled = 0) / count(*) AS on_time_rate
FROM staging_flights LEFT JOIN airports a ON a.airport_code = upper(trim(origin_code, ' '))
WHERE origin_code IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
