-- uses: measured_trees
WITH answers(question_no, label, value, most) AS (
    SELECT 1, species, count(*), 5 FROM trees GROUP BY species
    UNION ALL SELECT 2, NULL, count(*), NULL FROM trees
        WHERE concat_ws('|', species, care_taker, dbh, legal_status) ILIKE '%lantern bough%'
    UNION ALL SELECT 3, NULL, max(dbh_value), NULL FROM measured_trees
    UNION ALL SELECT 4, care_taker, count(DISTINCT species), NULL FROM trees GROUP BY care_taker
    UNION ALL SELECT 5, o_orderstatus, avg(o_totalprice), NULL FROM orders
        WHERE o_orderpriority ILIKE '%urgent%' GROUP BY o_orderstatus
    UNION ALL SELECT 6, p_brand, count(*), 3 FROM part WHERE p_size > 40 GROUP BY p_brand
    UNION ALL SELECT 7, l_returnflag, sum(l_quantity), NULL FROM lineitem GROUP BY l_returnflag
)
SELECT question_no::BIGINT AS question_no,
    row_number() OVER (PARTITION BY question_no ORDER BY value DESC, label) - 1 AS row_no,
    'answered' AS status, label, value
FROM answers
QUALIFY most IS NULL OR row_no < most
UNION ALL SELECT 8, 0, 'declined', NULL, NULL
