SELECT m.* EXCLUDE (amounts, station_allocation_gpd), tp_dsc AS water_use_level_1,
       amounts, station_allocation_gpd
FROM mean_allocation m LEFT JOIN code ON tp_id = use_lvl_1_tp_cd
