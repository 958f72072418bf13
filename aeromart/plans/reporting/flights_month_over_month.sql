WITH months AS (
  SELECT upper(trim(origin_code, ' ')) AS origin_code,
    date_trunc('month', flight_date)::DATE AS month_start, count(*) AS flights
  FROM staging_flights WHERE year(flight_date) BETWEEN 2020 AND 2030 GROUP BY 1, 2
)
SELECT now.*, before.flights AS prior_flights,
  (now.flights - before.flights) / before.flights AS mom_change
FROM months now
LEFT JOIN months before ON before.origin_code IS NOT DISTINCT FROM now.origin_code
  AND before.month_start = (now.month_start - INTERVAL 1 MONTH)::DATE
