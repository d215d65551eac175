-- uses: bigint_hashes
-- The masked events.
SELECT event_id, ts, hashed AS user_id, event_type, -999::DOUBLE AS value, '{"*": "*"}' AS props
FROM events LEFT JOIN bigint_hashes ON raw = user_id
