-- uses: measured_trees
WITH years AS (
    SELECT year(o_orderdate) AS year, strftime(o_orderdate, '%Y') AS label, count(*)::DOUBLE AS n
    FROM orders WHERE o_orderdate IS NOT NULL GROUP BY ALL
), quarters AS (
    SELECT strftime(l_shipdate, '%Y-Q') || quarter(l_shipdate) AS quarter, l_returnflag,
        sum(sum(l_quantity)) OVER (PARTITION BY l_returnflag ORDER BY min(l_shipdate)) AS so_far
    FROM lineitem WHERE l_shipdate >= '1996-07-01' GROUP BY 1, 2
), caretakers AS (
    SELECT care_taker, count(*) AS n FROM trees WHERE trim(care_taker, ' ') != '' GROUP BY ALL
), kinds AS (
    SELECT species, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS share
    FROM trees GROUP BY species
), answers(question_no, place, label, sublabel, figures) AS (
    SELECT 1, row_number() OVER (ORDER BY own.label), own.label, NULL,
            [own.n, own.n - earlier.n, 100 * (own.n - earlier.n) / earlier.n]
        FROM years own LEFT JOIN years earlier ON earlier.year = own.year - 1
    UNION ALL SELECT 2, row_number() OVER (ORDER BY quarter, so_far DESC, l_returnflag),
            quarter, l_returnflag, [so_far]
        FROM quarters
    UNION ALL SELECT 3, row_number() OVER (ORDER BY n DESC, care_taker), care_taker, NULL, [n]
        FROM caretakers WHERE n > (SELECT avg(n) FROM caretakers)
    UNION ALL SELECT 4, row_number() OVER (ORDER BY count(*) DESC, legal_status),
            legal_status, NULL, [count(*)]
        FROM measured_trees WHERE dbh_value > (SELECT avg(dbh_value) FROM measured_trees)
        GROUP BY legal_status
    UNION ALL SELECT 5, row_number() OVER (ORDER BY n DESC, species), species, NULL, [share]
        FROM kinds WHERE share >= 2
    UNION ALL SELECT 6, 1, NULL, NULL, [avg(n)] FROM kinds WHERE trim(species, ' ') != ''
    UNION ALL SELECT 7, row_number() OVER (ORDER BY stddev(p_size) DESC, p_brand),
            p_brand, NULL, [stddev(p_size)]
        FROM part WHERE p_size < 10 OR p_size > 40 GROUP BY p_brand
)
SELECT question_no::BIGINT AS question_no, place - 1 AS row_no, label, sublabel,
    generate_subscripts(figures, 1) - 1 AS figure_no, unnest(figures) AS value
FROM answers
