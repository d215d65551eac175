-- uses: bigint_hashes
-- Orders per customer, grouped on the raw keys and masked afterwards.
SELECT hashed AS customer_key, md5(c_name) AS customer_name, count(o_orderkey) AS order_count,
    sum(o_totalprice) AS total_price, max(o_orderdate) AS last_order
FROM customer
JOIN bigint_hashes ON raw = c_custkey
LEFT JOIN orders ON o_custkey = c_custkey
GROUP BY ALL
