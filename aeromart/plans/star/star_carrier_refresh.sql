WITH statements AS (
  SELECT NULL::BIGINT AS update_id, upper(trim(c.carrier_code, ' ')) AS carrier_code,
    carrier_name, carrier_type, country, TIMESTAMP '2020-01-01' AS effective_at
  FROM carriers c
  QUALIFY c.carrier_code = min(c.carrier_code) OVER (PARTITION BY upper(trim(c.carrier_code, ' ')))
  UNION ALL
  SELECT update_id, upper(trim(carrier_code, ' ')), carrier_name, carrier_type, country,
    effective_at
  FROM carrier_updates WHERE trim(carrier_code, ' ') <> ''
), counted AS (
  SELECT *, [carrier_name, carrier_type, country] AS attributes FROM statements
  QUALIFY row_number() OVER (
    PARTITION BY carrier_code, effective_at ORDER BY update_id DESC NULLS LAST) = 1
), openers AS (
  SELECT * FROM counted
  QUALIFY attributes IS DISTINCT FROM
    lag(attributes) OVER (PARTITION BY carrier_code ORDER BY effective_at)
), flown AS (
  SELECT upper(trim(carrier_code, ' ')) AS carrier_code, count(*) AS flights,
    count(*) FILTER (coalesce(arr_delay, 0) < 15 AND coalesce(cancelled, 0) = 0) AS on_time
  FROM staging_flights
  WHERE year(flight_date) BETWEEN 2020 AND 2030 AND origin_code || dest_code IS NOT NULL
  GROUP BY ALL
)
SELECT carrier_code,
  -- SHA-256 of the code's UTF-16LE bytes, for characters of the basic multilingual plane.
  sha256(unhex(array_to_string(list_transform(regexp_extract_all(carrier_code, '(?s).'),
    lambda c: printf('%02x%02x', unicode(c) % 256, unicode(c) // 256)), ''))) AS carrier_hk,
  carrier_name, carrier_type, country, effective_at AS valid_from,
  count(*) OVER (PARTITION BY carrier_code) AS versions,
  carrier_code NOT IN (SELECT upper(trim(c.carrier_code, ' ')) FROM carriers c) AS is_new,
  coalesce(flights, 0) AS flights, coalesce(on_time, 0) AS on_time_flights
FROM openers LEFT JOIN flown USING (carrier_code)
QUALIFY effective_at = max(effective_at) OVER (PARTITION BY carrier_code)
