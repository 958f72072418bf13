WITH last_change AS (
  SELECT * FROM flight_changes WHERE op_code IN (1, 2, 4)
  QUALIFY row_number() OVER (
    PARTITION BY flight_id ORDER BY start_lsn DESC, seq_val DESC, op_code DESC) = 1
), live AS (
  FROM staging_flights ANTI JOIN last_change USING (flight_id)
  UNION ALL BY NAME
  FROM last_change WHERE op_code <> 1
), loaded AS (
  SELECT sha256(concat_ws('|', flight_date, carrier_code, origin_code, dest_code, dep_time))
      AS flight_hk,
    flight_date, max(flight_id) AS flight_id
  FROM (FROM staging_flights UNION ALL BY NAME FROM flight_changes WHERE op_code IN (2, 4))
  WHERE flight_date IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL
    AND coalesce(cancelled, 0) IN (0, 1)
  GROUP BY ALL
)
SELECT *, if(flight_id IN (SELECT flight_id FROM live), 'CORRECTED', 'DELETED') AS stale_reason
FROM loaded
WHERE flight_hk NOT IN (
  SELECT sha256(concat_ws('|', flight_date, carrier_code, origin_code, dest_code, dep_time))
  FROM live
  WHERE flight_date IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL
    AND coalesce(cancelled, 0) IN (0, 1)
)
