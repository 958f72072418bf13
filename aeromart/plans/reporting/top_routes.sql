WITH routes AS (
  SELECT upper(trim(origin_code, ' ')) AS origin_code, upper(trim(dest_code, ' ')) AS dest_code,
    count(*) AS flights,
    count(*) FILTER (arr_delay < 15 AND cancelled = 0) / count(*) AS on_time_rate,
    avg(arr_delay) AS avg_arr_delay, avg(distance_miles) AS avg_distance
  FROM staging_flights GROUP BY 1, 2
)
SELECT origin_code, dest_code,
  row_number() OVER (ORDER BY flights DESC, origin_code, dest_code)::INT AS route_rank,
  flights, on_time_rate, avg_arr_delay, avg_distance
FROM routes WHERE origin_code <> '' AND dest_code <> '' QUALIFY route_rank <= 25
