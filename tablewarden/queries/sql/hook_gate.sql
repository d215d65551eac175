-- Whether each build needs its grants and masks again.
SELECT run_id, has_attachments,
    CASE WHEN materialization = 'ephemeral' THEN 'ephemeral'
        WHEN materialization = 'snapshot'
            THEN if(has_attachments, 'already_masked', 'bare_snapshot')
        WHEN materialization IN ('table', 'view') THEN 'rebuilt'
        WHEN (materialization = 'seed' OR materialization LIKE '%incremental%') AND full_refresh
            THEN 'full_refresh'
        ELSE 'skipped' END AS reason,
    reason IN ('bare_snapshot', 'rebuilt', 'full_refresh') AS apply_masks,
    reason <> 'ephemeral' AS run_grants
FROM (
    SELECT DISTINCT *,
        EXISTS (FROM attached_policies a WHERE a.database_name = r.database_name
            AND a.schema_name = r.schema_name AND a.table_name = r.model_name) AS has_attachments
    FROM model_runs r
)
