-- The access state with its statements as lists, which are null where the text is unreadable.
SELECT * EXCLUDE (grants, revokes),
    CASE WHEN json_type(grants) = 'ARRAY' AND json_type(grants, '$[*]') <@ ['VARCHAR']
        THEN grants ->> '$[*]' END AS grants,
    CASE WHEN json_type(revokes) = 'ARRAY' AND json_type(revokes, '$[*]') <@ ['VARCHAR']
        THEN revokes ->> '$[*]' END AS revokes,
    if(lower(materialization) = 'view', 'view', 'table') AS object_kind,
    created_timestamp = max(created_timestamp) OVER (PARTITION BY project_name) AS is_current
FROM (
    SELECT * REPLACE (try_cast(grants AS JSON) AS grants, try_cast(revokes AS JSON) AS revokes)
    FROM access_state
)
