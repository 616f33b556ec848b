SELECT care_taker, count(*) AS tree_count
FROM trees
WHERE species = 'Velmora x tessalina :: Greybark: Harbor Fan'
GROUP BY care_taker
