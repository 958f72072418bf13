WITH flights AS (FROM staging_flights), flown AS (
  SELECT upper(trim(code, ' ')) AS airport_code,
    coalesce(min(city) FILTER (leaves), min(city) FILTER (NOT leaves)) AS city
  FROM (
    SELECT origin_code AS code, origin_city AS city, true AS leaves FROM flights
    UNION ALL
    SELECT dest_code, dest_city, false FROM flights
  )
  WHERE code IS NOT NULL GROUP BY ALL
)
SELECT airport_code, airport_name, coalesce(city_name, city) AS city_name, state_code, country,
  latitude, longitude, time_zone, coalesce(hub_listed, false) AS is_hub,
  hub_listed IS NOT NULL AS enriched
FROM flown LEFT JOIN airports USING (airport_code)
