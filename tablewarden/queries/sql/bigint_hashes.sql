-- The signed 64-bit FNV-1a hash of every bigint that some query masks.
SELECT raw, ((list_reduce(
    [((raw >> (8 * i)) & 255)::HUGEINT FOR i IN range(8)],
    lambda state, byte: xor(state, byte) * 1099511628211 % 18446744073709551616,
    14695981039346656037::HUGEINT
) + 9223372036854775808) % 18446744073709551616 - 9223372036854775808)::BIGINT AS hashed
FROM (
    SELECT unnest([payslip_id, employer_id, person_id, ytd_cents]) AS raw FROM payslips
    UNION SELECT user_id FROM events
    UNION SELECT c_custkey FROM customer
    UNION SELECT o_custkey FROM orders
    UNION SELECT unnest([l_orderkey, l_partkey]) FROM lineitem
)
