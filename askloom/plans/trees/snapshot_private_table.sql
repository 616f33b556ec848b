SELECT species FROM trees ORDER BY tree_id LIMIT 100
