-- uses: measured_trees
SELECT species, avg(dbh_value) AS average_dbh, count(*) AS total_trees,
    count(dbh_value) AS trees_with_valid_dbh
FROM measured_trees
GROUP BY species
