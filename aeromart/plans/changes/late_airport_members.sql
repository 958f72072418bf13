WITH mentions AS (
  SELECT flight_id, start_lsn, unnest([true, false]) AS leaves,
    upper(trim(unnest([origin_code, dest_code]), ' ')) AS airport_code,
    unnest([origin_city, dest_city]) AS city
  FROM flight_changes WHERE op_code IN (2, 4)
), known AS (
  SELECT upper(trim(unnest([origin_code, dest_code]), ' ')) AS airport_code FROM staging_flights
)
SELECT airport_code, sha256(airport_code) AS airport_hk,
  if(bool_or(leaves), 'origin', 'dest') AS found_as,
  if(bool_or(leaves), min(city) FILTER (leaves), min(city) FILTER (NOT leaves)) AS city_name,
  min(start_lsn) AS first_lsn, count(DISTINCT flight_id) AS flights
FROM mentions ANTI JOIN known USING (airport_code)
WHERE airport_code IS NOT NULL GROUP BY airport_code
