-- uses: measured_trees
WITH dated AS (
    SELECT *, strftime(o_orderdate, '%Y') AS year, strftime(o_orderdate, '%Y-%m') AS month,
        strftime(o_orderdate, '%Y-Q') || quarter(o_orderdate) AS quarter
    FROM orders
), seconds AS (
    SELECT year, o_orderpriority, count(*) AS n FROM dated GROUP BY year, o_orderpriority
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY n DESC, o_orderpriority) = 2
), answers(question_no, place, label, sublabel, figures) AS (
    SELECT 1, row_number() OVER (ORDER BY year), year, NULL, [count(*)::DOUBLE]
        FROM dated GROUP BY year
    UNION ALL SELECT 2, row_number() OVER (ORDER BY quarter), quarter, NULL,
            [quantile_cont(o_totalprice, 0.5), quantile_cont(o_totalprice, 0.9)]
        FROM dated WHERE year >= '1997' GROUP BY quarter
    UNION ALL (SELECT 3, 1, month, NULL, [count(*)] FROM dated WHERE year < '1997'
        GROUP BY month ORDER BY count(*) DESC, month LIMIT 1)
    UNION ALL SELECT 4, row_number() OVER (ORDER BY year), year, o_orderpriority, [n] FROM seconds
    UNION ALL SELECT 5, row_number() OVER (ORDER BY sum(l_quantity) DESC, l_returnflag),
            l_returnflag, NULL, [sum(l_quantity)]
        FROM lineitem WHERE year(l_shipdate) = 1996 GROUP BY l_returnflag
    UNION ALL SELECT 6, row_number() OVER (ORDER BY median(dbh_value) DESC, care_taker),
            care_taker, NULL, [median(dbh_value)]
        FROM measured_trees GROUP BY care_taker
    UNION ALL (SELECT 7, 1, species, NULL, [count(*)] FROM trees
        GROUP BY species ORDER BY count(*) DESC, species LIMIT 1 OFFSET 1)
)
SELECT question_no::BIGINT AS question_no, place - 1 AS row_no, label, sublabel,
    generate_subscripts(figures, 1) - 1 AS figure_no, unnest(figures) AS value
FROM answers
