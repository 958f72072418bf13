WITH calendar AS (
  SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INT AS date_key
  FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day)
), members AS (
  SELECT 'date' AS key_role, date_key::VARCHAR AS key_value FROM calendar
  UNION ALL SELECT 'carrier', carrier_code FROM carriers
  UNION ALL SELECT unnest(['origin', 'dest']), airport_code FROM airports
), foreign_keys AS (
  SELECT fact_flight_id, unnest(['date', 'carrier', 'origin', 'dest']) AS key_role,
    upper(trim(unnest([date_key::VARCHAR, carrier_code, origin_code, dest_code]), ' ')) AS key_value
  FROM legacy_flights
), orphans AS (
  SELECT *, count(*) OVER (PARTITION BY fact_flight_id) AS faults
  FROM foreign_keys ANTI JOIN members USING (key_role, key_value)
)
SELECT key_role, key_value, count(*) AS fact_rows, count(*) FILTER (faults = 1) AS sole_fault_rows,
  min(fact_flight_id) AS first_fact_id
FROM orphans GROUP BY ALL
