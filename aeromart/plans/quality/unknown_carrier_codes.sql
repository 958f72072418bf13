WITH codes AS (
  SELECT carrier_code, upper(trim(carrier_code, ' ')) AS clean_code, count(*) AS flights,
    min(flight_date) AS first_date, max(flight_date) AS last_date
  FROM staging_flights ANTI JOIN carriers USING (carrier_code)
  WHERE carrier_code IS NOT NULL GROUP BY 1
)
SELECT carrier_code, clean_code,
  CASE
    WHEN clean_code = '' THEN 'BLANK'
    WHEN clean_code IN (SELECT carrier_code FROM carriers) THEN 'SPELLING'
    WHEN clean_code IN (SELECT upper(trim(carrier_code, ' ')) FROM carrier_updates)
      THEN 'IN_REGISTER'
    ELSE 'UNKNOWN'
  END AS finding,
  flights, first_date, last_date
FROM codes
