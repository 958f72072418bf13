WITH flights AS (
  SELECT * FROM staging_flights
  WHERE flight_date IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL
    AND coalesce(cancelled, 0) IN (0, 1)
), flown AS (
  SELECT upper(trim(code, ' ')) AS airport_code,
    coalesce(min(city) FILTER (leaves), min(city) FILTER (NOT leaves)) AS city
  FROM (
    SELECT origin_code AS code, origin_city AS city, true AS leaves FROM flights
    UNION ALL
    SELECT dest_code, dest_city, false FROM flights
  )
  WHERE code IS NOT NULL GROUP BY ALL
)
SELECT 'carrier' AS dimension_name, carrier_code AS member_code,
  sha256(upper(trim(carrier_code, ' '))) AS member_hk, carrier_name, carrier_type, country,
  TIMESTAMP '2020-01-01' AS valid_from, true AS is_current, NULL::VARCHAR AS city_name
FROM carriers
UNION ALL
SELECT 'airport', airport_code, sha256(airport_code), NULL, NULL, NULL, NULL, NULL, city FROM flown
