WITH delivered AS (
  SELECT * EXCLUDE (flight_id, loaded_at)
    REPLACE (coalesce(cancelled, 0) AS cancelled, coalesce(diverted, 0) AS diverted)
  FROM staging_flights
)
SELECT * FROM delivered
EXCEPT
SELECT * FROM delivered
WHERE flight_date IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL
  AND coalesce(cancelled, 0) IN (0, 1)
