WITH last_change AS (
  SELECT * FROM flight_changes WHERE op_code IN (1, 2, 4)
  QUALIFY row_number() OVER (
    PARTITION BY flight_id ORDER BY start_lsn DESC, seq_val DESC, op_code DESC) = 1
), live AS (
  FROM staging_flights ANTI JOIN last_change USING (flight_id)
  UNION ALL BY NAME
  FROM last_change WHERE op_code <> 1
), touched AS (
  SELECT date_trunc('month', flight_date)::DATE AS touched_month FROM flight_changes
  UNION
  SELECT date_trunc('month', flight_date)::DATE
  FROM staging_flights SEMI JOIN flight_changes USING (flight_id)
), summary AS (
  SELECT date_trunc('month', flight_date)::DATE AS month_start,
    upper(trim(carrier_code, ' ')) AS carrier_code, count(*) AS flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (arr_delay < 15 AND cancelled = 0) AS on_time_flights,
    sum(distance_miles)::BIGINT AS total_distance
  FROM live GROUP BY 1, 2
)
SELECT *, EXISTS (FROM touched WHERE touched_month IS NOT DISTINCT FROM month_start) AS refreshed
FROM summary
