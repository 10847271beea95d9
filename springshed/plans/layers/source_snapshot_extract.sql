WITH leading_key(table_name, present, key) AS (
    SELECT 'projects', true, cur_id FROM projects
    UNION ALL SELECT 'proj_sites', true, site_id FROM proj_sites
    UNION ALL SELECT 'cmplnc_items', true, cmplnc_item_id FROM cmplnc_items
    UNION ALL SELECT 'stations', true, stn_id FROM stations
    UNION ALL SELECT 'proj_stations', true, cur_id FROM proj_stations
    UNION ALL SELECT 'allocations', true, alloc_id FROM allocations
    UNION ALL SELECT 'code_dict', true, tp_id FROM code_dict
    UNION ALL SELECT unnest(['projects', 'proj_sites', 'cmplnc_items', 'stations', 'proj_stations',
                             'allocations', 'code_dict']), NULL, NULL
)
SELECT table_name, count(present) AS row_count, count(present) - count(key) AS null_keys,
       count(DISTINCT key) AS distinct_keys, min(key) AS min_key, max(key) AS max_key
FROM leading_key
GROUP BY table_name
