SELECT 'raw_flights' AS item, count(*) AS row_count FROM raw_flights
UNION ALL SELECT 'staging_flights', count(*) FROM staging_flights
UNION ALL SELECT 'legacy_flights', count(*) FROM legacy_flights
UNION ALL SELECT 'carriers', count(*) FROM carriers
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'gold_archive', 0
UNION ALL SELECT 'cancelled_no_arrival', count(*) FROM legacy_flights
  WHERE cancelled = 1 AND arr_time IS NULL
UNION ALL SELECT 'in_window', count(*) FROM legacy_flights
  WHERE date_key BETWEEN 20240701 AND 20240731
