SELECT
  sha256(concat_ws('|', flight_date, carrier_code, origin_code, dest_code, dep_time)) AS flight_hk,
  strftime(flight_date, '%Y%m%d')::INT AS date_key,
  sha256(upper(trim(carrier_code, ' '))) AS carrier_hk,
  sha256(upper(trim(origin_code, ' '))) AS origin_hk,
  sha256(upper(trim(dest_code, ' '))) AS dest_hk,
  if(dep_time BETWEEN 0 AND 2359 AND dep_time % 100 < 60,
    printf('%02d:%02d:00', dep_time // 100, dep_time % 100), NULL) AS dep_clock,
  if(arr_time BETWEEN 0 AND 2359 AND arr_time % 100 < 60,
    printf('%02d:%02d:00', arr_time // 100, arr_time % 100), NULL) AS arr_clock,
  dep_delay, arr_delay, coalesce(cancelled, 0) AS cancelled, cancellation_code,
  coalesce(diverted, 0) AS diverted, distance_miles,
  coalesce(arr_delay < 15 AND cancelled = 0, false)::INT AS is_on_time
FROM staging_flights
WHERE flight_date IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL
  AND coalesce(cancelled, 0) IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY flight_hk ORDER BY loaded_at DESC, flight_id DESC) = 1
