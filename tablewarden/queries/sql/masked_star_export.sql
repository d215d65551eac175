-- uses: bigint_hashes
-- Lines, orders and customers, joined on their raw keys and masked afterwards.
SELECT (SELECT hashed FROM bigint_hashes WHERE raw = l.l_orderkey) AS l_orderkey,
    (SELECT hashed FROM bigint_hashes WHERE raw = l.l_partkey) AS l_partkey,
    l_linenumber, -999::DOUBLE AS l_extendedprice,
    (SELECT hashed FROM bigint_hashes WHERE raw = o.o_custkey) AS o_custkey,
    o_orderstatus, if(o_orderkey IS NULL, NULL, -999::DOUBLE) AS o_totalprice,
    md5(c_name) AS c_name, c_mktsegment
FROM lineitem l
LEFT JOIN orders o ON o_orderkey = l.l_orderkey
LEFT JOIN customer ON c_custkey = o.o_custkey
