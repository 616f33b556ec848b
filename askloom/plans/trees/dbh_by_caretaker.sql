-- uses: measured_trees
SELECT care_taker, count(*) AS total_trees,
    round(avg(dbh_exact)::DECIMAL(30, 10), 2)::DOUBLE AS avg_dbh,
    count(dbh_value) AS valid_dbh_count
FROM measured_trees
WHERE species = 'Velmora x tessalina :: Greybark: Harbor Fan'
GROUP BY care_taker
