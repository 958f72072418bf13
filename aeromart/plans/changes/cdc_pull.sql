WITH ranges AS (
  SELECT *,
    coalesce(last_lsn,
      (SELECT min(start_lsn) FROM flight_changes WHERE source_table = w.source_table)) AS from_lsn,
    (SELECT max(start_lsn) FROM flight_changes) AS to_lsn
  FROM cdc_watermarks w
), pulls AS (
  SELECT r.*, coalesce(from_lsn <= to_lsn, false) AS pulled,
    count(*) FILTER (op_code = 1) AS deletes, count(*) FILTER (op_code = 2) AS inserts,
    count(*) FILTER (op_code = 4) AS updates
  FROM ranges r
  LEFT JOIN (SELECT DISTINCT * FROM flight_changes) c
    ON c.source_table = r.source_table AND start_lsn BETWEEN from_lsn AND to_lsn
  GROUP BY ALL
)
SELECT source_table, from_lsn, to_lsn, pulled, deletes, inserts, updates,
  if(pulled, to_lsn, last_lsn) AS new_lsn,
  if(pulled, deletes + inserts + updates, last_row_count) AS new_row_count
FROM pulls
