WITH loaded AS (
  SELECT * FROM staging_flights
  WHERE year(flight_date) BETWEEN 2020 AND 2030
    AND origin_code IS NOT NULL AND dest_code IS NOT NULL
    AND upper(trim(carrier_code, ' ')) IN (SELECT carrier_code FROM carriers)
), drifting AS (
  SELECT flight_year, flight_month FROM (
    SELECT flight_year, flight_month, 1 AS weight FROM staging_flights
    UNION ALL
    SELECT year(flight_date), month(flight_date), -1 FROM loaded
  )
  GROUP BY ALL HAVING sum(weight) <> 0
)
SELECT 'dim_date' AS item, 4018::BIGINT AS amount
UNION ALL SELECT 'dim_carrier', count(*) FROM carriers
UNION ALL SELECT 'dim_airport', count(DISTINCT upper(trim(code, ' ')))
  FROM (SELECT unnest([origin_code, dest_code]) AS code FROM staging_flights)
UNION ALL SELECT 'fact', count(*) FROM loaded
UNION ALL SELECT 'quarantine', count(*) FROM staging_flights ANTI JOIN loaded USING (flight_id)
UNION ALL SELECT 'orphan_rows', 0
UNION ALL SELECT 'drift_months', count(*) FROM drifting
UNION ALL SELECT 'cancelled_arrival', count(*) FROM loaded
  WHERE cancelled = 1 AND arr_time BETWEEN 0 AND 2359 AND arr_time % 100 < 60
