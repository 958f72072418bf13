SELECT state_code, count(*) AS flights,
  avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM staging_flights LEFT JOIN airports ON airport_code = upper(trim(origin_code, ' '))
GROUP BY 1
