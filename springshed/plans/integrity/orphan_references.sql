WITH child(check_name, parent, missing_id) AS (
    SELECT 'catalog_links.from_id', 'column', from_id FROM catalog_links
    UNION ALL SELECT 'catalog_links.to_id', 'column', to_id FROM catalog_links
    UNION ALL SELECT 'proj_sites.cur_id', 'project', cur_id FROM proj_sites
    UNION ALL SELECT 'proj_stations.cur_id', 'project', cur_id FROM proj_stations
    UNION ALL SELECT 'cmplnc_items.cur_id', 'project', cur_id FROM cmplnc_items
    UNION ALL SELECT 'projects.cup_cur_id', 'project', cup_cur_id FROM projects
    UNION ALL SELECT 'projects.related.rltd_cur_id', 'project', rltd_cur_id FROM relation
    UNION ALL SELECT 'proj_stations.stn_id', 'station', stn_id FROM proj_stations
    UNION ALL SELECT 'cmplnc_items.stn_id', 'station', stn_id FROM cmplnc_items
    UNION ALL SELECT 'allocations.stn_id', 'station', stn_id FROM allocations
    UNION ALL SELECT 'stations.inv_id', 'well', inv_id FROM stations
), present(parent, missing_id) AS (
    SELECT 'column', id FROM catalog_columns
    UNION ALL SELECT 'project', cur_id FROM projects
    UNION ALL SELECT 'station', stn_id FROM stations
    UNION ALL SELECT 'well', inv_id FROM well_inv
)
SELECT check_name, missing_id, count(*) AS row_count
FROM child ANTI JOIN present USING (parent, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
