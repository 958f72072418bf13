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
), carrier_codes AS (
  SELECT upper(trim(carrier_code, ' ')) AS code, count(*) AS copies FROM carriers GROUP BY 1
), airport_codes AS (
  SELECT upper(trim(airport_code, ' ')) AS code, count(*) AS copies FROM airports GROUP BY 1
), checks AS (
  SELECT 'month_counts' AS check_name, count(*) AS violations
    FROM months WHERE staging_rows <> curated_rows
  UNION ALL SELECT 'orphan_rows', count(*) FROM legacy_flights
    WHERE (date_key IN (SELECT date_key FROM calendar)
      AND upper(trim(carrier_code, ' ')) IN (SELECT code FROM carrier_codes)
      AND upper(trim(origin_code, ' ')) IN (SELECT code FROM airport_codes)
      AND upper(trim(dest_code, ' ')) IN (SELECT code FROM airport_codes)) IS NOT TRUE
  UNION ALL SELECT 'carrier_keys', count(*) FROM carrier_codes WHERE copies > 1
  UNION ALL SELECT 'airport_keys', count(*) FROM airport_codes WHERE copies > 1
  UNION ALL SELECT 'date_coverage', count(DISTINCT date_key)
    FROM legacy_flights ANTI JOIN calendar USING (date_key)
  UNION ALL SELECT 'cancelled_arrival', count(arr_time) FROM legacy_flights WHERE cancelled = 1
)
SELECT *, violations = 0 AS passed FROM checks
