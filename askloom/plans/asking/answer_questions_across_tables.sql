WITH items AS (
    FROM lineitem
    LEFT JOIN orders ON o_orderkey = l_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN part ON p_partkey = l_partkey
    LEFT JOIN supplier ON s_suppkey = l_suppkey
    LEFT JOIN nation ON n_nationkey = s_nationkey
), answers(question_no, label, value) AS (
    SELECT 1, o_orderpriority, sum(l_quantity) FROM items GROUP BY o_orderpriority
    UNION ALL SELECT 2, r_name, count(*) FROM orders
        LEFT JOIN customer ON c_custkey = o_custkey
        LEFT JOIN nation ON n_nationkey = c_nationkey
        LEFT JOIN region ON r_regionkey = n_regionkey
        GROUP BY r_name
    UNION ALL SELECT 3, p_type, sum(l_extendedprice) FROM items
        WHERE c_mktsegment ILIKE '%machinery%' GROUP BY p_type
    UNION ALL SELECT 4, n_name, avg(l_discount) FROM items GROUP BY n_name
    UNION ALL SELECT 5, o_orderstatus, avg(o_totalprice) FROM orders
        WHERE o_orderkey IN (SELECT l_orderkey FROM lineitem WHERE l_quantity > 45)
        GROUP BY o_orderstatus
    UNION ALL SELECT 6, NULL, count(*) FROM customer WHERE NOT EXISTS (
        FROM orders WHERE o_custkey = c_custkey AND o_orderpriority ILIKE '%urgent%')
)
SELECT question_no::BIGINT AS question_no, 'answered' AS status, label, value FROM answers
UNION ALL SELECT 7, 'declined', NULL, NULL
