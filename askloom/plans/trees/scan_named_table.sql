SELECT 'town-open-data' AS project_id, 'greenery' AS dataset_id, 'trees' AS table_id,
    unnest(range(5)) AS col_no,
    unnest(['tree_id', 'species', 'care_taker', 'dbh', 'legal_status']) AS column_name,
    unnest(['INTEGER', 'STRING', 'STRING', 'STRING', 'STRING']) AS column_type,
    count(*) AS row_count,
    unnest([count(tree_id), count(species), count(care_taker), count(dbh), count(legal_status)])
        AS filled_count
FROM trees
