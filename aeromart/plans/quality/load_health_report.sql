WITH calendar AS (
  SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INT AS date_key
  FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day)
), events AS (
  SELECT flight_year AS year_no, flight_month AS month_no, 'staged' AS kind,
    flight_date IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL
      AND coalesce(cancelled, 0) IN (0, 1) AS passes
  FROM staging_flights
  UNION ALL BY NAME
  SELECT year(day)::INT AS year_no, month(day)::INT AS month_no, 'curated' AS kind
  FROM legacy_flights JOIN calendar USING (date_key)
  UNION ALL BY NAME
  SELECT year(started_at)::INT AS year_no, month(started_at)::INT AS month_no, 'run' AS kind,
    upper(trim(run_status, ' ')) AS status, ended_at IS NULL AS unfinished
  FROM run_log
)
SELECT year_no, month_no, count(*) FILTER (kind = 'staged') AS staging_rows,
  count(*) FILTER (kind = 'curated') AS curated_rows,
  if(staging_rows = curated_rows, 'OK', 'DRIFT') AS drift_status,
  count(*) FILTER (NOT passes) AS quarantined_rows, count(*) FILTER (kind = 'run') AS runs,
  count(*) FILTER (status = 'SUCCESS') AS succeeded_runs,
  count(*) FILTER (status = 'FAILED') AS failed_runs,
  count(*) FILTER (unfinished) AS unfinished_runs
FROM events GROUP BY 1, 2
