-- uses: hook_gate, parsed_masking_state
-- Per day, the builds that left a table readable.
SELECT project_name, finished_at::DATE AS build_day, count(DISTINCT run_id) AS alert_count,
    min(finished_at) AS first_finished, max(finished_at) AS last_finished
FROM model_runs
JOIN hook_gate USING (run_id)
JOIN parsed_masking_state USING (project_name, database_name, schema_name, model_name)
WHERE reason = 'skipped' AND NOT has_attachments AND is_current AND len(masked_columns) > 0
GROUP BY ALL
