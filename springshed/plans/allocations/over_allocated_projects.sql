SELECT cur_id, alloc_yr, sum(alloc_qty) AS allocated_gpd, prmt_wtr_alloc_qty AS permitted_gpd,
       allocated_gpd - permitted_gpd AS excess_gpd, count(DISTINCT stn_id) AS stations
FROM allocation
JOIN (SELECT DISTINCT cur_id, site_id, proj_wtr_srce_id, stn_id FROM proj_stations)
     USING (site_id, proj_wtr_srce_id, stn_id)
JOIN project USING (cur_id)
WHERE alloc_yr IS NOT NULL AND alloc_qty IS NOT NULL
GROUP BY cur_id, alloc_yr, prmt_wtr_alloc_qty
HAVING allocated_gpd > permitted_gpd
