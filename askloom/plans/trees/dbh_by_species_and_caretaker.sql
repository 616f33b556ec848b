-- uses: measured_trees
SELECT species, care_taker, round(avg(dbh_exact)::DECIMAL(30, 10), 2)::DOUBLE AS avg_dbh,
    count(*) AS tree_count
FROM measured_trees
GROUP BY species, care_taker
