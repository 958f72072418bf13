WITH calendar AS (
  SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INT AS date_key
  FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day)
)
SELECT year(day)::INT AS flight_year, month(day)::INT AS flight_month, count(*) AS curated_rows
FROM legacy_flights JOIN calendar USING (date_key)
GROUP BY ALL ORDER BY ALL
