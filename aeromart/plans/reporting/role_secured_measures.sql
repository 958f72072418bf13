WITH visible AS (
  SELECT 'analyst' AS role_name, * FROM staging_flights
  UNION ALL
  SELECT 'east_coast', * FROM staging_flights
  WHERE upper(trim(origin_code, ' ')) IN (
    SELECT airport_code FROM airports
    WHERE state_code IN ('NY', 'NJ', 'PA', 'MA', 'CT', 'RI', 'VT', 'NH', 'ME'))
)
SELECT role_name, upper(trim(carrier_code, ' ')) AS carrier_code, count(*) AS flights,
  count(*) FILTER (cancelled = 1) AS cancelled_flights,
  count(*) FILTER (arr_delay < 15 AND cancelled = 0) / count(*) AS on_time_rate,
  avg(arr_delay) AS avg_arr_delay
FROM visible GROUP BY 1, 2
