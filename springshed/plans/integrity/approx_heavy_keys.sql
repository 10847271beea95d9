SELECT key_name, key_value, count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY key_name))::BIGINT AS total_rows
FROM (
    SELECT 'allocations.site_id' AS key_name, site_id AS key_value FROM allocations
    UNION ALL SELECT 'cmplnc_items.cur_id', cur_id FROM cmplnc_items
    UNION ALL SELECT 'proj_stations.cur_id', cur_id FROM proj_stations
    UNION ALL SELECT 'projects.dep_lic_no', dep_lic_no FROM projects
)
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
QUALIFY row_count * 100 >= total_rows
