WITH calendar AS (
  SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INT AS date_key
  FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day)
)
SELECT date_key FROM legacy_flights EXCEPT SELECT date_key FROM calendar
