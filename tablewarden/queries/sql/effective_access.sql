-- uses: rule_matches
-- Each identity's level on each node.
SELECT project_name, unique_id, database_name, schema_name, model_name,
    identity_type, identity_name, access_level, rule_id
FROM rule_matches WHERE wins
