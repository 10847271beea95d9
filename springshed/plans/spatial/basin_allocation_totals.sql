SELECT shape_id AS area_id, alloc_yr, tp_dsc AS water_use, sum(alloc_qty) AS total_gpd,
       count(DISTINCT stn_id) AS stations
FROM allocation
JOIN station USING (stn_id)
JOIN cover c ON c.x = org_x AND c.y = org_y
LEFT JOIN code ON tp_id = use_lvl_1_tp_cd
WHERE layer = 'basin'
GROUP BY ALL
