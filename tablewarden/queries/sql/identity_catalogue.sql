-- Every identity with its members and its use in rules.
SELECT identity_type, identity_name, identity_type || ':' || identity_name AS label,
    identity_type IN ('user', 'role') AS can_be_exempt,
    (SELECT count(*) FROM identities m WHERE list_contains(m.member_of,
        {identity_type: i.identity_type, identity_name: i.identity_name})) AS direct_members,
    (SELECT count(DISTINCT project_name) FROM access_rules r
        WHERE r.identity_type = i.identity_type AND r.identity_name = i.identity_name)
        AS project_count,
    EXISTS (FROM identities o
        WHERE o.identity_name = i.identity_name AND o.identity_type <> i.identity_type)
        AS name_shared
FROM identities i
