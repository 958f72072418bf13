SELECT
  CASE grouping(country, state_code, airport_name)
    WHEN 0 THEN 'airport' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total'
  END AS level_name,
  country, state_code, airport_name,
  count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
  count(*) FILTER (arr_delay < 15 AND cancelled = 0) / count(*) AS on_time_rate,
  avg(dep_delay) AS avg_dep_delay
FROM staging_flights LEFT JOIN airports ON airport_code = upper(trim(origin_code, ' '))
GROUP BY ROLLUP (country, state_code, airport_name) HAVING count(*) > 0
