WITH both_sides AS (
  SELECT flight_id, date_key, carrier_code, origin_code, dest_code, dep_time, arr_time,
    dep_delay, arr_delay, cancelled, diverted, distance_miles, false AS reloaded
  FROM legacy_flights
  UNION ALL
  SELECT flight_id, strftime(flight_date, '%Y%m%d')::INT,
    carrier_code, origin_code, dest_code, dep_time, arr_time,
    dep_delay, arr_delay, cancelled, diverted, distance_miles, true
  FROM staging_flights WHERE flight_date IS NOT NULL
)
SELECT * FROM both_sides
QUALIFY reloaded = (sum(if(reloaded, 1, -1)) OVER (PARTITION BY date_key // 100) <> 0)
