SELECT start_lsn, seq_val, op_code, committed_at, source_table, flight_id
FROM flight_changes
QUALIFY committed_at >= max(committed_at) OVER () - INTERVAL 10080 MINUTE
