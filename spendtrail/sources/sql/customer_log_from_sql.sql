WITH run_sales AS (
    SELECT DATE '1996-03-01' AS run_date, c_name AS email, o_orderkey AS order_id, o_orderdate::DATE AS day,
        coalesce(try_cast(l_quantity AS DECIMAL(12, 3)) * try_cast(p_retailprice AS DECIMAL(19, 4)), 0) AS revenue
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN part ON l_partkey = p_partkey
)
SELECT * EXCLUDE (partition_date) FROM ($log_of_run_sales)
