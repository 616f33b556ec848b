-- uses: measured_trees
WITH top_species AS (
    SELECT species, count(*) AS n FROM trees GROUP BY species ORDER BY n DESC, species LIMIT 2
), keepers AS (
    SELECT t.species, care_taker, count(*) AS tree_count, avg(dbh_value) AS mean
    FROM measured_trees t JOIN top_species s ON t.species IS NOT DISTINCT FROM s.species
    GROUP BY t.species, care_taker
    QUALIFY row_number() OVER (PARTITION BY t.species ORDER BY tree_count DESC, care_taker) = 1
), priorities AS (
    SELECT o_orderpriority AS priority, count(*) AS n,
        row_number() OVER (ORDER BY n DESC, priority) AS place
    FROM orders GROUP BY priority QUALIFY place <= 3
), chosen AS (
    FROM orders JOIN priorities ON o_orderpriority IS NOT DISTINCT FROM priority
), answers(conversation_no, turn_no, label, sublabel, value) AS (
    SELECT 1, 1, species, NULL, n FROM top_species
    UNION ALL SELECT 1, 2, species, care_taker, tree_count FROM keepers
    UNION ALL SELECT 1, 3, species, care_taker, mean FROM keepers
    UNION ALL SELECT 2, 1, priority, NULL, n FROM priorities
    UNION ALL SELECT 2, greatest(place, 2), priority, o_orderstatus, count(*) FROM chosen
        GROUP BY place, priority, o_orderstatus
    UNION ALL SELECT 2, 4, NULL, NULL, avg(o_totalprice) FROM chosen
)
SELECT conversation_no::BIGINT AS conversation_no, turn_no, 'answered' AS status, label, sublabel,
    value
FROM answers
UNION ALL SELECT 3, 1, 'declined', NULL, NULL, NULL
