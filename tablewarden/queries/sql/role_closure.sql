-- Everything that each identity holds, by walking all routes that visit no identity twice.
WITH RECURSIVE memberships AS (
    SELECT DISTINCT who, [held.identity_type, held.identity_name] AS target
    FROM (SELECT [identity_type, identity_name] AS who, unnest(member_of) AS held FROM identities)
    JOIN identities ON held.identity_type = identity_type AND held.identity_name = identity_name
), routes AS (
    SELECT [who, target] AS route FROM memberships WHERE who <> target
    UNION ALL
    SELECT list_append(route, target) FROM routes JOIN memberships ON who = route[-1]
    WHERE NOT list_contains(route, target)
)
SELECT route[1][1] AS identity_type, route[1][2] AS identity_name,
    route[-1][1] AS held_type, route[-1][2] AS held_name, min(len(route) - 1)::INTEGER AS distance
FROM routes GROUP BY ALL
