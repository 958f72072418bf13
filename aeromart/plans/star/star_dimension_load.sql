WITH flights AS (FROM staging_flights), flown AS (
  SELECT upper(trim(code, ' ')) AS airport_code,
    coalesce(min(city) FILTER (leaves), min(city) FILTER (NOT leaves)) AS city
  FROM (
    SELECT origin_code AS code, origin_city AS city, true AS leaves FROM flights
    UNION ALL
    SELECT dest_code, dest_city, false FROM flights
  )
  WHERE code IS NOT NULL GROUP BY ALL
), keyed AS (
  SELECT 'carrier' AS dimension_name, carrier_code AS member_code, carrier_name AS member_label,
    NULL::BOOLEAN AS is_hub,
    [upper(trim(carrier_code, ' ')),
      concat_ws('|', carrier_code, carrier_name, carrier_type, country)] AS texts
  FROM carriers
  UNION ALL
  SELECT 'airport', airport_code, city, coalesce(hub_listed, false), [airport_code]
  FROM flown LEFT JOIN airports USING (airport_code)
), hashed AS (
  -- SHA-256 of each text's UTF-16LE bytes, for characters of the basic multilingual plane.
  SELECT *, list_transform(texts, lambda text: sha256(unhex(array_to_string(
    list_transform(regexp_extract_all(text, '(?s).'),
      lambda c: printf('%02x%02x', unicode(c) % 256, unicode(c) // 256)), '')))) AS hashes
  FROM keyed
)
SELECT dimension_name, member_code, hashes[1] AS member_hk, member_label,
  hashes[2] AS record_hash, is_hub
FROM hashed
