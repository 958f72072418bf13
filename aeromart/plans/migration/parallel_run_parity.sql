WITH sides AS (
  SELECT *, true AS is_star,
    (coalesce(arr_delay, 0) < 15 AND coalesce(cancelled, 0) = 0)::INT AS is_on_time
  FROM staging_flights
  WHERE year(flight_date) BETWEEN 2020 AND 2030
    AND origin_code IS NOT NULL AND dest_code IS NOT NULL
    AND upper(trim(carrier_code, ' ')) IN (SELECT carrier_code FROM carriers)
  UNION ALL
  (SELECT *, false, coalesce(arr_delay < 15 AND cancelled = 0, false)::INT
    FROM staging_flights
    WHERE flight_date IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL
      AND coalesce(cancelled, 0) IN (0, 1)
    QUALIFY row_number() OVER (
      PARTITION BY flight_date, carrier_code, origin_code, dest_code, dep_time
      ORDER BY loaded_at DESC, flight_id DESC) = 1)
), amounts AS (
  SELECT date_trunc('month', flight_date)::DATE AS month_start, is_star,
    unnest(['flights', 'cancelled_flights', 'on_time_flights', 'total_distance']) AS measure_name,
    unnest([1, if(cancelled = 1, 1, 0), is_on_time, coalesce(distance_miles, 0)]) AS amount
  FROM sides
)
SELECT month_start, measure_name, sum(if(is_star, amount, 0))::BIGINT AS star_value,
  sum(if(is_star, 0, amount))::BIGINT AS lake_value,
  star_value - lake_value AS difference, difference = 0 AS agrees
FROM amounts GROUP BY 1, 2
