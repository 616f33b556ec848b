-- uses: messages, requests, measured_trees
WITH results AS (
    SELECT m.conv_id, seq, result.data[1]['species'] AS species
    FROM messages m JOIN requests USING (request_id)
    WHERE tag = 'data/result' AND table_name = 'town-open-data.greenery.trees' AND species IS NOT NULL
), totals AS (
    SELECT species, count(*) AS species_trees FROM trees GROUP BY species
), leaders AS (
    SELECT species, care_taker, count(*) AS tree_count, avg(dbh_value) AS avg_dbh
    FROM measured_trees WHERE care_taker IS NOT NULL GROUP BY species, care_taker
    QUALIFY row_number() OVER (PARTITION BY species ORDER BY count(*) DESC, care_taker) = 1
)
SELECT conv_id, seq, species, coalesce(species_trees, 0) AS species_trees, care_taker,
    coalesce(tree_count, 0) AS tree_count, avg_dbh
FROM results LEFT JOIN totals USING (species) LEFT JOIN leaders USING (species)
