-- uses: parsed_access_state, catalog_objects
-- Every stored revoke, the undoing of every stored grant, and sweeping revokes for unreadable rows.
WITH live AS (
    SELECT *, if(identity_type IN ('role', 'group'), upper(identity_type) || ' ', '')
        || '"' || replace(identity_name, '"', '""') || '"' AS who
    FROM parsed_access_state NATURAL JOIN catalog_objects NATURAL JOIN identities
)
SELECT project_name, unnest(revokes) AS statement FROM live
UNION
SELECT project_name, 'REVOKE' || regexp_replace(substring(granted, 6), ' TO ', ' FROM ')
FROM (SELECT project_name, unnest(grants) AS granted FROM live)
WHERE granted LIKE 'GRANT % TO %'
UNION
SELECT project_name, format('REVOKE USAGE ON SCHEMA {} FROM {};', schema_name, who)
FROM live WHERE grants IS NULL AND revokes IS DISTINCT FROM [] OR revokes IS NULL AND grants != []
UNION
SELECT project_name, format('REVOKE ALL ON {}.{} FROM {};', schema_name, model_name, who)
FROM live WHERE grants IS NULL AND revokes IS NULL
