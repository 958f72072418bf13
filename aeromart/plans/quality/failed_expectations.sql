SELECT result_id, row_number() OVER (ORDER BY evaluated_at DESC, result_id DESC) AS recency,
  run_id, rule_id, evaluated_at, failing_rows, target_table, rule_definition, severity
FROM dq_results LEFT JOIN dq_rules USING (rule_id)
WHERE NOT passed
