-- uses: measured_trees
SELECT tree_id,
    nullif(trim(split_part(species, '::', 1), ' '), '') AS scientific_name,
    nullif(trim(split_part(species, '::', 2), ' '), '') AS common_name,
    coalesce(species NOT IN ('Unlisted ::', 'Vacant site ::', '::'), false) AS is_named,
    care_taker AS caretaker, dbh_value
FROM measured_trees
