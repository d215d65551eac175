-- uses: wanted_statements, parsed_access_state, catalog_objects
-- The revokes and grants between stored and wanted state, for valid and invalid projects alike.
WITH wanted AS (
    FROM wanted_statements NATURAL SEMI JOIN catalog_objects
    SEMI JOIN identities USING (identity_type, identity_name)
), previous AS (
    FROM parsed_access_state NATURAL SEMI JOIN catalog_objects
    SEMI JOIN identities USING (identity_type, identity_name)
)
(SELECT project_name, 'revoke' AS phase, unnest(revokes) AS statement FROM previous
    EXCEPT SELECT project_name, 'revoke', unnest(revokes) FROM wanted)
UNION ALL
(SELECT project_name, 'grant', unnest(grants) FROM wanted
    EXCEPT SELECT project_name, 'grant', unnest(grants) FROM previous)
