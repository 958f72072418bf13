SELECT source_file, line_no, loaded_at, fl_date, op_unique_carrier, origin, dest,
  dep_time, arr_time, arr_delay, cancelled
FROM raw_flights
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)
