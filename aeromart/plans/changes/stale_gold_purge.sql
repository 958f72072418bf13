WITH events AS (
  SELECT *, row_number() OVER (
    ORDER BY start_lsn DESC NULLS LAST, seq_val DESC, op_code DESC, loaded_at DESC, flight_id DESC
  ) AS age
  FROM (FROM staging_flights UNION BY NAME FROM flight_changes WHERE op_code IN (1, 2, 4))
), judged AS (
  SELECT *, age = min(age) OVER (PARTITION BY flight_id) AS live,
    sha256(concat_ws('|', flight_date, carrier_code, origin_code, dest_code, dep_time)) AS flight_hk
  FROM events
)
SELECT flight_hk, strftime(flight_date, '%Y%m%d')::INT AS date_key, flight_id, start_lsn,
  dep_delay, arr_delay, coalesce(cancelled, 0) AS cancelled, coalesce(diverted, 0) AS diverted,
  distance_miles, coalesce(arr_delay < 15 AND cancelled = 0, false)::INT AS is_on_time,
  age > min(age) OVER (PARTITION BY flight_hk) AS restored
FROM judged
WHERE op_code IS DISTINCT FROM 1
  AND flight_date IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL
  AND coalesce(cancelled, 0) IN (0, 1)
QUALIFY age = min(age) FILTER (live) OVER (PARTITION BY flight_hk)
