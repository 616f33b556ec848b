WITH leaders AS (
    SELECT species, count(*) AS species_total
    FROM trees GROUP BY species ORDER BY species_total DESC, species NULLS LAST LIMIT 10
)
SELECT t.species, care_taker, count(*) AS tree_count, species_total,
    ((2000 * count(*) + species_total) // (2 * species_total)) / 10 AS share_pct
FROM trees t JOIN leaders l ON t.species IS NOT DISTINCT FROM l.species
GROUP BY t.species, care_taker, species_total
