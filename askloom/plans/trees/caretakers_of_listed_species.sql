SELECT species, care_taker, count(*) AS tree_count
FROM trees
WHERE species IN ('Unlisted ::', 'Velmora x tessalina :: Greybark: Harbor Fan')
GROUP BY species, care_taker
