-- uses: role_closure
-- Each user with itself and everything that it holds.
SELECT identity_name AS user_name, identity_type, identity_name, true AS is_self
FROM identities WHERE identity_type = 'user'
UNION ALL
SELECT identity_name, held_type, held_name, false FROM role_closure WHERE identity_type = 'user'
