-- uses: parsed_access_state, catalog_objects
-- Every stored grant whose table and identity exist.
SELECT DISTINCT project_name, unnest(grants) AS statement
FROM parsed_access_state NATURAL JOIN catalog_objects NATURAL JOIN identities
