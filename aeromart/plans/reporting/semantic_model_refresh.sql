WITH flights AS (
  SELECT * REPLACE (
      upper(trim(carrier_code, ' ')) AS carrier_code, upper(trim(origin_code, ' ')) AS origin_code),
    date_trunc('month', flight_date)::DATE AS month_start
  FROM staging_flights
)
SELECT month_start, carrier_code, origin_code, carrier_name, state_code, count(*) AS flights,
  count(*) FILTER (cancelled = 1) AS cancelled_flights,
  count(*) FILTER (arr_delay < 15 AND cancelled = 0) AS on_time_flights,
  cancelled_flights / count(*) AS cancelled_rate, on_time_flights / count(*) AS on_time_rate,
  avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
  avg(distance_miles) AS avg_distance, sum(distance_miles)::BIGINT AS total_distance,
  CASE WHEN on_time_rate >= 0.8 THEN 1 WHEN on_time_rate >= 0.7 THEN 0 ELSE -1 END AS kpi_status
FROM flights
LEFT JOIN carriers USING (carrier_code)
LEFT JOIN airports ON airport_code = origin_code
GROUP BY 1, 2, 3, 4, 5
