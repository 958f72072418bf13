WITH outbound AS (
  SELECT upper(trim(origin_code, ' ')) AS airport_code, count(*) AS departures,
    avg(dep_delay) AS avg_dep_delay,
    count(*) FILTER (arr_delay < 15 AND cancelled = 0) / count(*) AS outbound_on_time_rate
  FROM staging_flights GROUP BY 1
), inbound AS (
  SELECT upper(trim(dest_code, ' ')) AS airport_code, count(*) AS arrivals,
    avg(arr_delay) AS avg_arr_delay,
    count(*) FILTER (arr_delay < 15 AND cancelled = 0) / count(*) AS inbound_on_time_rate
  FROM staging_flights GROUP BY 1
)
SELECT airport_code, airport_name, coalesce(departures, 0) AS departures,
  coalesce(arrivals, 0) AS arrivals, avg_dep_delay, avg_arr_delay,
  outbound_on_time_rate, inbound_on_time_rate
FROM airports LEFT JOIN outbound USING (airport_code) LEFT JOIN inbound USING (airport_code)
