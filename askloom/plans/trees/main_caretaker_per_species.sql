SELECT species, care_taker, count(*) AS tree_count,
    (sum(count(*)) OVER (PARTITION BY species))::BIGINT AS species_total
FROM trees
GROUP BY species, care_taker
QUALIFY row_number() OVER (PARTITION BY species ORDER BY count(*) DESC, care_taker NULLS LAST) = 1
