SELECT row_number() OVER (ORDER BY count(*) DESC, species) AS place, species,
    nullif(trim(split_part(species, '::', 1), ' '), '') AS scientific_name,
    nullif(trim(split_part(species, '::', 2), ' '), '') AS common_name,
    count(*) AS tree_count
FROM trees
WHERE species NOT IN ('Unlisted ::', 'Vacant site ::', '::')
GROUP BY species
QUALIFY place <= 10
