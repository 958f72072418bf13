WITH calendar AS (
  SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INT AS date_key
  FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day)
), days AS (
  SELECT day, (SELECT count(*) FROM staging_flights WHERE flight_date = day) AS staged,
    (SELECT count(*) FROM legacy_flights l WHERE l.date_key = calendar.date_key) AS curated
  FROM calendar
), clean AS (
  SELECT *, day - row_number() OVER (ORDER BY day)::INT AS streak
  FROM days
  WHERE staged = curated AND day BETWEEN (SELECT min(day) FROM days WHERE staged + curated > 0)
    AND (SELECT max(day) FROM days WHERE staged + curated > 0)
)
SELECT min(day) AS first_day, max(day) AS last_day, count(*)::INT AS clean_days,
  sum(staged)::BIGINT AS flights, clean_days >= 30 AS cutover_ready,
  if(cutover_ready, first_day + 29, NULL) AS ready_on
FROM clean GROUP BY streak
