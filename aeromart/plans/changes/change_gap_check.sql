WITH feed AS (
  SELECT *, committed_at >= max(committed_at) OVER () - INTERVAL 10080 MINUTE AS retained
  FROM (SELECT DISTINCT * FROM flight_changes)
), captures AS (
  SELECT source_table, last_lsn, min(start_lsn) FILTER (retained) AS oldest_lsn,
    (SELECT max(start_lsn) FROM feed) AS newest_lsn,
    count(*) FILTER (unread AND retained) AS pending_changes,
    count(*) FILTER (unread AND NOT retained) AS lost_changes
  FROM (
    SELECT *, op_code IN (1, 2, 4) AND (last_lsn IS NULL OR start_lsn > last_lsn) AS unread
    FROM cdc_watermarks LEFT JOIN feed USING (source_table)
  )
  GROUP BY source_table, last_lsn
)
SELECT source_table, last_lsn, oldest_lsn, newest_lsn,
  CASE
    WHEN last_lsn IS NULL THEN 'UNSET'
    WHEN last_lsn > newest_lsn THEN 'AHEAD'
    WHEN last_lsn < oldest_lsn OR lost_changes > 0 THEN 'EXPIRED'
    ELSE 'OK'
  END AS gap_status,
  pending_changes, lost_changes,
  gap_status IN ('AHEAD', 'EXPIRED') OR lost_changes > 0 AS needs_reload
FROM captures
