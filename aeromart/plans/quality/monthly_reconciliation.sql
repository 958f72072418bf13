WITH calendar AS (
  SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INT AS date_key
  FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day)
), months AS (
  SELECT flight_year, flight_month,
    count(*) FILTER (staged) AS staging_rows, count(*) FILTER (NOT staged) AS curated_rows
  FROM (
    SELECT flight_year, flight_month, true AS staged FROM staging_flights
    UNION ALL
    SELECT year(day)::INT, month(day)::INT, false FROM legacy_flights JOIN calendar USING (date_key)
  )
  GROUP BY ALL
)
SELECT *, staging_rows - curated_rows AS row_variance,
  if(row_variance = 0, 'OK', 'DRIFT') AS drift_status
FROM months
