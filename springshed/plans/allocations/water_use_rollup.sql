SELECT alloc_yr, depth::INT AS depth,
       if(depth >= 1, coalesce(a.tp_dsc, 'Unspecified'), NULL) AS level_1,
       if(depth >= 2, coalesce(b.tp_dsc, 'Unspecified'), NULL) AS level_2,
       if(depth >= 3, coalesce(c.tp_dsc, 'Unspecified'), NULL) AS level_3,
       if(depth >= 4, coalesce(d.tp_dsc, 'Unspecified'), NULL) AS level_4,
       sum(alloc_qty) AS total_gpd, count(DISTINCT stn_id) AS stations
FROM (SELECT *, unnest(range(5)) AS depth FROM allocation)
LEFT JOIN code a ON a.tp_id = use_lvl_1_tp_cd
LEFT JOIN code b ON b.tp_id = use_lvl_2_tp_cd
LEFT JOIN code c ON c.tp_id = use_lvl_3_tp_cd
LEFT JOIN code d ON d.tp_id = use_lvl_4_tp_cd
GROUP BY ALL
