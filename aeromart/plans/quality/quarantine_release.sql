WITH last_change AS (
  SELECT * FROM flight_changes WHERE op_code IN (1, 2, 4)
  QUALIFY row_number() OVER (
    PARTITION BY flight_id ORDER BY start_lsn DESC, seq_val DESC, op_code DESC) = 1
), tested AS (
  SELECT flight_id, start_lsn, op_code,
    concat_ws(',', if(flight_date IS NULL, 'flight_date', NULL),
      if(origin_code IS NULL, 'origin_code', NULL), if(dest_code IS NULL, 'dest_code', NULL),
      if(cancelled NOT IN (0, 1), 'cancelled', NULL)) AS failed
  FROM (FROM staging_flights UNION ALL BY NAME FROM last_change)
)
SELECT staged.flight_id, staged.failed AS failed_before,
  CASE
    WHEN changed.op_code IS NULL THEN 'UNTOUCHED'
    WHEN changed.op_code = 1 THEN 'DELETED'
    WHEN changed.failed = '' THEN 'RELEASED'
    ELSE 'STILL_FAILING'
  END AS outcome,
  if(outcome = 'DELETED', NULL, coalesce(changed.failed, staged.failed)) AS failed_now,
  changed.start_lsn AS last_lsn
FROM tested staged
LEFT JOIN tested changed ON changed.flight_id = staged.flight_id AND changed.op_code IS NOT NULL
WHERE staged.op_code IS NULL AND staged.failed <> ''
