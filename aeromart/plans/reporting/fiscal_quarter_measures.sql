SELECT (year(flight_date) + if(month(flight_date) >= 7, 1, 0))::INT AS fiscal_year,
  ((quarter(flight_date) + 1) % 4 + 1)::INT AS fiscal_quarter, carrier_type,
  count(*) AS flights, sum(distance_miles)::BIGINT AS total_distance,
  count(*) FILTER (arr_delay < 15 AND cancelled = 0) / count(*) AS on_time_rate,
  CASE WHEN on_time_rate >= 0.8 THEN 1 WHEN on_time_rate >= 0.7 THEN 0 ELSE -1 END AS kpi_status
FROM staging_flights f LEFT JOIN carriers c ON c.carrier_code = upper(trim(f.carrier_code, ' '))
WHERE year(flight_date) BETWEEN 2020 AND 2030 GROUP BY 1, 2, 3
