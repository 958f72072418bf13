WITH typed AS (
  SELECT loaded_at, source_file, line_no,
    if(regexp_full_match(trim(fl_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
      try_cast(trim(fl_date, ' ') AS DATE), NULL) AS flight_date,
    upper(trim(op_unique_carrier, ' ')) AS carrier_code,
    upper(trim(origin, ' ')) AS origin_code, upper(trim(dest, ' ')) AS dest_code,
    list_transform(
      [dep_time, arr_time, dep_delay, arr_delay, cancelled, diverted, distance_miles],
      lambda x: try_cast(regexp_extract(x, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INT)) AS n
  FROM raw_flights
), flights AS (
  SELECT *, n[1] AS dep_time, n[2] AS arr_time, n[3] AS dep_delay, n[4] AS arr_delay,
    coalesce(n[5], 0) AS cancelled, coalesce(n[6], 0) AS diverted, n[7] AS distance_miles
  FROM typed WHERE flight_date IS NOT NULL AND carrier_code IS NOT NULL
), latest AS (
  SELECT *, strftime(flight_date, '%Y%m%d')::INT AS date_key,
    sha256(concat(flight_date, '||', carrier_code, '||', origin_code, '||', dest_code, '||',
      dep_time, '||', arr_time, '||', distance_miles, '||', cancelled, '||', diverted))
      AS lineage_id
  FROM flights
  QUALIFY row_number() OVER (
    PARTITION BY lineage_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT lineage_id, date_key, carrier_code, origin_code, dest_code,
  if(dep_time BETWEEN 0 AND 2359 AND dep_time % 100 < 60,
    printf('%02d:%02d:00', dep_time // 100, dep_time % 100), NULL) AS dep_clock,
  if(arr_time BETWEEN 0 AND 2359 AND arr_time % 100 < 60,
    printf('%02d:%02d:00', arr_time // 100, arr_time % 100), NULL) AS arr_clock,
  dep_delay, arr_delay, cancelled, diverted, distance_miles
FROM latest
