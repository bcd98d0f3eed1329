SELECT date_trunc('month', o_orderdate)::DATE AS order_month, if(r_regionkey IS NULL, 'Unknown', r_name) AS region_name,
    count(*) AS line_count, count(DISTINCT l_orderkey) AS order_count,
    sum(round(coalesce(try_cast(l_extendedprice::VARCHAR AS DECIMAL(20,2)), 0)
        * (1 - coalesce(try_cast(l_discount::VARCHAR AS DECIMAL(12,4)), 0)), 2))::DECIMAL(18,2) AS net_revenue
FROM lineitem
    LEFT JOIN orders ON o_orderkey = l_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ALL
