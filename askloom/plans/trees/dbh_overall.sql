-- uses: measured_trees
SELECT round(avg(dbh_exact)::DECIMAL(30, 10), 2)::DOUBLE AS overall_avg_dbh,
    count(*) AS total_trees, count(dbh_value) AS valid_dbh_count,
    count(*) - count(dbh) AS null_dbh_count, count(dbh) - count(dbh_value) AS bad_dbh_count
FROM measured_trees
