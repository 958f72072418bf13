WITH periods AS (
  SELECT carrier_code, grain, date_trunc(grain, flight_date)::DATE AS period_start,
    count(*) AS flights
  FROM (
    SELECT upper(trim(carrier_code, ' ')) AS carrier_code, flight_date,
      unnest(['year', 'quarter', 'month', 'day']) AS grain
    FROM staging_flights WHERE year(flight_date) BETWEEN 2020 AND 2030
  )
  GROUP BY ALL
)
SELECT now.*, before.flights AS prior_flights,
  (now.flights - before.flights) / before.flights AS yoy_change
FROM periods now
LEFT JOIN periods before ON before.carrier_code IS NOT DISTINCT FROM now.carrier_code
  AND before.grain = now.grain AND before.period_start = (now.period_start - INTERVAL 1 YEAR)::DATE
