-- uses: hook_gate, hook_grants, hook_masks
-- The numbers of statements that each build receives.
SELECT run_id, project_name, reason,
    (SELECT count(*) FROM hook_grants g WHERE g.run_id = r.run_id) AS grant_count,
    (SELECT count(*) FROM hook_masks m WHERE m.run_id = r.run_id) AS attach_count
FROM (SELECT DISTINCT run_id, project_name FROM model_runs) r JOIN hook_gate USING (run_id)
