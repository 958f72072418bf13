WITH measured AS (
  SELECT c.carrier_code, carrier_name, carrier_type, count(*) AS flights,
    count(*) FILTER (cancelled = 1) / count(*) AS cancelled_rate,
    count(*) FILTER (arr_delay < 15 AND cancelled = 0) / count(*) AS on_time_rate,
    avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
  FROM staging_flights f JOIN carriers c ON c.carrier_code = upper(trim(f.carrier_code, ' '))
  GROUP BY ALL
)
SELECT *,
  CASE WHEN on_time_rate >= 0.8 THEN 1 WHEN on_time_rate >= 0.7 THEN 0 ELSE -1 END AS kpi_status,
  (SELECT 1 + count(*) FROM measured other WHERE other.on_time_rate > this.on_time_rate)::INT
    AS on_time_rank
FROM measured this
