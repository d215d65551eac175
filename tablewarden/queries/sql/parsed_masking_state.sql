-- The masking state with its columns as a list, which is empty where the text is unreadable.
SELECT * EXCLUDE (masking_config),
    coalesce(list_filter(
        from_json(try_cast(masking_config AS JSON), '[{"column_name": "VARCHAR",
            "users_with_access": ["VARCHAR"], "roles_with_access": ["VARCHAR"]}]'),
        lambda item: item.column_name IS NOT NULL), []) AS masked_columns,
    created_timestamp = max(created_timestamp) OVER (PARTITION BY project_name) AS is_current
FROM masking_state
