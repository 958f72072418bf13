WITH years AS (
  SELECT year(flight_date)::INT AS year_no, count(*) AS flights,
    count(*) FILTER (cancelled = 1) / count(*) AS cancelled_rate,
    count(*) FILTER (arr_delay < 15 AND cancelled = 0) / count(*) AS on_time_rate,
    CASE WHEN on_time_rate >= 0.8 THEN 1 WHEN on_time_rate >= 0.7 THEN 0 ELSE -1 END AS kpi_status
  FROM staging_flights WHERE year(flight_date) BETWEEN 2020 AND 2030 GROUP BY 1
)
SELECT now.*, (now.flights - before.flights) / before.flights AS yoy_change
FROM years now LEFT JOIN years before ON before.year_no = now.year_no - 1
