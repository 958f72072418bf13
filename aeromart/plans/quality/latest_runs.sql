SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id)::INT AS recency,
  * EXCLUDE run_id
FROM run_log QUALIFY recency <= 5
