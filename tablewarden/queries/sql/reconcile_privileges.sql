-- uses: access_errors, wanted_statements, held_privileges
-- The statements that are wanted but not in effect, and the undoing of those in effect but unwanted.
WITH passing AS (SELECT project_name FROM access_errors WHERE fault IS NULL),
managed AS (
    (SELECT database_name, schema_name, model_name FROM eligible_nodes NATURAL JOIN passing
    INTERSECT SELECT database_name, schema_name, table_name FROM catalog_columns)
    EXCEPT SELECT database_name, schema_name, model_name FROM access_state NATURAL ANTI JOIN passing
), granted AS (
    SELECT *, split_part(unnest(grants), ' ', 2) AS word
    FROM wanted_statements NATURAL JOIN passing NATURAL JOIN managed
), wanted AS (
    SELECT database_name, schema_name, if(word = 'USAGE', '', model_name) AS model_name,
        identity_type, identity_name,
        unnest(if(word = 'ALL', ['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'DROP', 'REFERENCES'],
            [word])) AS privilege
    FROM granted
), held AS (
    SELECT database_name, schema_name, table_name AS model_name, identity_type, identity_name,
        privilege
    FROM held_privileges
), changes AS (
    SELECT 'grant' AS phase, * FROM (FROM wanted EXCEPT FROM held)
    UNION ALL BY NAME
    SELECT 'revoke' AS phase, * FROM (FROM held EXCEPT FROM wanted) NATURAL JOIN managed
    WHERE identity_type = 'public'
        OR [identity_type, identity_name] IN (SELECT [identity_type, identity_name] FROM identities)
), statements AS (
    SELECT DISTINCT database_name, phase, format('{} {} ON {} {} {};', upper(phase), privilege,
        if(model_name = '', 'SCHEMA ' || schema_name, schema_name || '.' || model_name),
        if(phase = 'grant', 'TO', 'FROM'),
        if(identity_type = 'public', 'PUBLIC',
            if(identity_type IN ('role', 'group'), upper(identity_type) || ' ', '')
                || '"' || replace(identity_name, '"', '""') || '"')) AS statement
    FROM changes
)
SELECT database_name,
    row_number() OVER (PARTITION BY database_name ORDER BY phase DESC, statement) AS seq,
    phase, statement
FROM statements
