WITH dated AS (
  SELECT *, year(flight_date)::INT AS year_no, quarter(flight_date)::INT AS quarter_no,
    month(flight_date)::INT AS month_no, day(flight_date)::INT AS day_no
  FROM staging_flights WHERE year(flight_date) BETWEEN 2020 AND 2030
)
SELECT
  CASE grouping(year_no, quarter_no, month_no, day_no)
    WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'total'
  END AS level_name,
  year_no, quarter_no, month_no, day_no, monthname(make_date(2000, month_no, 1)) AS month_name,
  count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
  count(*) FILTER (arr_delay < 15 AND cancelled = 0) / count(*) AS on_time_rate,
  avg(arr_delay) AS avg_arr_delay, sum(distance_miles)::BIGINT AS total_distance
FROM dated GROUP BY ROLLUP (year_no, quarter_no, month_no, day_no) HAVING count(*) > 0
