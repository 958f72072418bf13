WITH keyed AS (
  SELECT *, strftime(flight_date, '%Y%m%d')::INT AS date_key,
    [concat_ws('|', flight_id, date_key, carrier_code, origin_code, dest_code, dep_time),
      upper(trim(carrier_code, ' ')), upper(trim(origin_code, ' ')),
      upper(trim(dest_code, ' '))] AS texts
  FROM staging_flights
  WHERE year(flight_date) BETWEEN 2020 AND 2030
    AND origin_code IS NOT NULL AND dest_code IS NOT NULL
    AND upper(trim(carrier_code, ' ')) IN (SELECT carrier_code FROM carriers)
), hashed AS (
  -- SHA-256 of each text's UTF-16LE bytes, for characters of the basic multilingual plane.
  SELECT *, list_transform(texts, lambda text: sha256(unhex(array_to_string(
    list_transform(regexp_extract_all(text, '(?s).'),
      lambda c: printf('%02x%02x', unicode(c) % 256, unicode(c) // 256)), '')))) AS hashes
  FROM keyed
)
SELECT hashes[1] AS flight_hk, flight_id, date_key,
  hashes[2] AS carrier_hk, hashes[3] AS origin_hk, hashes[4] AS dest_hk,
  if(dep_time BETWEEN 0 AND 2359 AND dep_time % 100 < 60,
    printf('%02d:%02d:00', dep_time // 100, dep_time % 100), NULL) AS dep_clock,
  if(arr_time BETWEEN 0 AND 2359 AND arr_time % 100 < 60,
    printf('%02d:%02d:00', arr_time // 100, arr_time % 100), NULL) AS arr_clock,
  dep_delay, arr_delay, coalesce(cancelled, 0) AS cancelled, cancellation_code,
  coalesce(diverted, 0) AS diverted, distance_miles,
  (coalesce(arr_delay, 0) < 15 AND coalesce(cancelled, 0) = 0)::INT AS is_on_time
FROM hashed
