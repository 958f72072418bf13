WITH statements AS (
  SELECT NULL::BIGINT AS update_id, carrier_code, carrier_name, carrier_type, country,
    TIMESTAMP '2020-01-01' AS effective_at
  FROM carriers
  UNION ALL
  SELECT update_id, upper(trim(carrier_code, ' ')), carrier_name, carrier_type, country,
    effective_at
  FROM carrier_updates WHERE trim(carrier_code, ' ') <> ''
), versioned AS (
  SELECT upper(trim(f.carrier_code, ' ')) AS carrier_code, effective_at IS NOT NULL AS has_version,
    carrier_name, carrier_type, flight_date, arr_delay, cancelled
  FROM staging_flights f
  LEFT JOIN statements s ON s.carrier_code = nullif(upper(trim(f.carrier_code, ' ')), '')
    AND effective_at <= flight_date::TIMESTAMP
  QUALIFY row_number() OVER (
    PARTITION BY flight_id ORDER BY effective_at DESC, update_id DESC NULLS LAST) = 1
)
SELECT carrier_code, has_version, carrier_name, carrier_type, count(*) AS flights,
  count(*) FILTER (arr_delay < 15 AND cancelled = 0) AS on_time_flights,
  min(flight_date) AS first_date, max(flight_date) AS last_date
FROM versioned GROUP BY ALL
