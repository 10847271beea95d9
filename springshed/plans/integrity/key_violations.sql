SELECT check_name, array_to_string([coalesce(part, '') FOR part IN key], '|') AS key_text,
       if(is_primary AND list_count(key) < len(key), 'null', 'repeated') AS violation, row_count
FROM (
    SELECT *, count(*) AS row_count
    FROM (
        SELECT 'column_names' AS check_name, false AS is_primary,
               [tier, owner_name, table_name, column_name] AS key FROM entry
        UNION ALL SELECT 'link_ends', true, [from_id, to_id]::VARCHAR[] FROM catalog_links
        UNION ALL SELECT 'inventory_id', true, [inv_id]::VARCHAR[] FROM well_inv
    )
    GROUP BY ALL
)
WHERE row_count > 1 OR violation = 'null'
