-- The signed 32-bit Murmur3 hash, seed 42, of every int in the payslips.
SELECT raw, ((xor(h5, h5 >> 16) + 2147483648) % 4294967296 - 2147483648)::INTEGER AS hashed
FROM (
    SELECT raw,
        (raw::HUGEINT + 4294967296) * 3432918353 % 4294967296 AS k1,
        ((k1 << 15) + (k1 >> 17)) * 461845907 % 4294967296 AS k2,
        xor(k2, 42) AS h1,
        (((h1 << 13) + (h1 >> 19)) * 5 + 3864292196) % 4294967296 AS h2,
        xor(h2, 4) AS h3,
        xor(h3, h3 >> 16) * 2246822507 % 4294967296 AS h4,
        xor(h4, h4 >> 13) * 3266489909 % 4294967296 AS h5
    FROM (SELECT revision AS raw FROM payslips UNION SELECT badge_no FROM payslips)
)
