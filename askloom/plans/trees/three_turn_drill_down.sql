-- uses: measured_trees
WITH leader AS (
    SELECT species, count(*) AS species_trees
    FROM trees
    WHERE species NOT IN ('Unlisted ::', 'Vacant site ::', '::')
    GROUP BY species ORDER BY species_trees DESC, species LIMIT 1
)
SELECT species, species_trees, care_taker, count(*) AS tree_count,
    count(dbh_value) AS valid_dbh_count,
    round(avg(dbh_exact)::DECIMAL(30, 10), 2)::DOUBLE AS avg_dbh
FROM measured_trees JOIN leader USING (species)
WHERE care_taker IS NOT NULL
GROUP BY species, species_trees, care_taker
ORDER BY tree_count DESC, care_taker LIMIT 1
