WITH keyed AS (
  SELECT *,
    [concat_ws('|', flight_id, strftime(flight_date, '%Y%m%d')::INT,
      carrier_code, origin_code, dest_code, dep_time), upper(trim(carrier_code, ' '))] AS texts
  FROM staging_flights WHERE flight_date IS NOT NULL
), hashed AS (
  -- SHA-256 of each text's UTF-16LE bytes, for characters of the basic multilingual plane.
  SELECT *, list_transform(texts, lambda text: sha256(unhex(array_to_string(
    list_transform(regexp_extract_all(text, '(?s).'),
      lambda c: printf('%02x%02x', unicode(c) % 256, unicode(c) // 256)), '')))) AS hashes
  FROM keyed
)
SELECT flight_id, hashes[1] AS star_flight_hk,
  sha256(concat_ws('|', flight_date, carrier_code, origin_code, dest_code, dep_time))
    AS lake_flight_hk,
  hashes[2] AS star_carrier_hk, sha256(texts[2]) AS lake_carrier_hk,
  count(*) OVER (PARTITION BY lake_flight_hk) AS shared_by
FROM hashed
