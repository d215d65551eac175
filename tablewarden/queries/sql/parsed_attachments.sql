-- The attachments with their column, which is null where the text is unreadable.
SELECT * EXCLUDE (inputs), table_name AS model_name, contains(policy_name, '_unmask_') AS unmasks,
    CASE WHEN json_type(inputs) = 'ARRAY' AND json_type(inputs, '$[*]') <@ ['VARCHAR']
        THEN inputs ->> '$[0]' END AS column_name
FROM (SELECT *, try_cast(input_columns AS JSON) AS inputs FROM attached_policies)
