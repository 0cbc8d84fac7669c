SELECT *, sha256(l_orderkey::VARCHAR) AS order_hk, sha256(l_partkey::VARCHAR) AS part_hk,
       sha256(l_suppkey::VARCHAR) AS supplier_hk,
       sha256(array_to_string([coalesce(k::VARCHAR, '\N') FOR k IN [l_orderkey, l_partkey, l_suppkey]], '||')) AS link_hk,
       coalesce(l_orderkey IN (SELECT o_orderkey FROM orders) AND l_partkey IN (SELECT p_partkey FROM part)
                AND l_suppkey IN (SELECT s_suppkey FROM supplier), false) AS in_all_hubs,
       'lineitem' AS record_source
FROM (SELECT DISTINCT l_orderkey, l_partkey, l_suppkey FROM lineitem)
