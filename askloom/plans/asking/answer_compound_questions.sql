-- uses: measured_trees
WITH by_species AS (
    SELECT species, count(*) AS total FROM trees GROUP BY species
), pairs AS (
    SELECT species, care_taker, count(*) AS n FROM trees GROUP BY ALL
), answers(question_no, label, sublabel, figures) AS (
    (SELECT 1, species, NULL, [total::DOUBLE] FROM by_species ORDER BY total, species LIMIT 1)
    UNION ALL (SELECT 2, care_taker, species, [n] FROM pairs
        QUALIFY row_number() OVER (PARTITION BY care_taker ORDER BY n DESC, species) <= 3)
    UNION ALL SELECT 3, NULL, NULL, [count(*)] FROM by_species WHERE total = 1
    UNION ALL SELECT 4, p.species, care_taker, [n, 100 * n / total]
        FROM pairs p JOIN (FROM by_species ORDER BY total DESC, species LIMIT 5) leaders
            ON p.species IS NOT DISTINCT FROM leaders.species
    UNION ALL SELECT 5, legal_status, NULL, [avg(dbh_value), count(*), count(dbh_value)]
        FROM measured_trees GROUP BY legal_status
    UNION ALL (SELECT 6, p_brand, NULL, [avg(p_size)] FROM part
        GROUP BY p_brand ORDER BY avg(p_size), p_brand LIMIT 3)
    UNION ALL (SELECT 7, o_orderstatus, o_orderpriority,
            [100 * count(*) / sum(count(*)) OVER (PARTITION BY o_orderstatus)]
        FROM orders GROUP BY o_orderstatus, o_orderpriority
        QUALIFY row_number() OVER (
            PARTITION BY o_orderstatus ORDER BY count(*) DESC, o_orderpriority) = 1)
)
SELECT question_no::BIGINT AS question_no, label, sublabel,
    generate_subscripts(figures, 1) - 1 AS figure_no, unnest(figures) AS value
FROM answers
