-- uses: measured_trees
SELECT care_taker, count(*) AS total_trees, count(*) - count(dbh_value) AS unusable_dbh_count
FROM measured_trees
GROUP BY care_taker
