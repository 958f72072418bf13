SELECT (dayofweek(flight_date) + 1)::INT AS day_of_week, dep_time // 100 AS dep_hour,
  dayname(flight_date) AS day_name, count(*) AS flights,
  avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM staging_flights
WHERE year(flight_date) BETWEEN 2020 AND 2030
  AND dep_time BETWEEN 0 AND 2359 AND dep_time % 100 < 60
GROUP BY ALL
