WITH evaluations AS (
  SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY evaluated_at, result_id) AS position,
    position - row_number() OVER (PARTITION BY rule_id, passed ORDER BY evaluated_at, result_id)
      AS streak,
    count(*) OVER (PARTITION BY rule_id) AS last_position
  FROM dq_results
)
SELECT rule_id, arg_min(result_id, position) AS first_result_id,
  min(evaluated_at) AS first_failed_at, max(evaluated_at) AS last_failed_at, count(*) AS failures,
  count(*) FILTER (failing_rows = -1) AS broken, max(failing_rows) AS worst_failing_rows,
  bool_or(position = last_position) AS still_failing
FROM evaluations WHERE NOT passed
GROUP BY rule_id, streak HAVING failures > 1
