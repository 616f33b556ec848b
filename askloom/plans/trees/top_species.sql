SELECT row_number() OVER (ORDER BY count(*) DESC, species NULLS LAST) AS place,
    species, count(*) AS tree_count
FROM trees
GROUP BY species
QUALIFY place <= 10
