SELECT DISTINCT org_x AS x, org_y AS y, s.stn_id::VARCHAR AS station_id,
       full_app_no AS project_number, piece.* EXCLUDE cur_id, fl_unq_well_id AS fluwid,
       kind.tp_dsc AS station_type,
       (SELECT tp_dsc FROM code WHERE tp_id = mon_well_tp_cd) AS monitoring_well_type,
       stn_nm AS station_name,
       (SELECT tp_dsc FROM code WHERE tp_id = stn_stts_cd) AS station_status,
       (SELECT nullif(tp_dsc, 'Unconfined Aquifer') FROM code WHERE tp_id = srce_tp_cd)
           AS water_source_type,
       srce_nm AS water_source_name,
       (SELECT tp_dsc FROM code WHERE tp_id = acct_mthd_tp_cd) AS meter_type,
       CASE kind.tp_dsc WHEN 'Pump' THEN pmp_intk_dmtr WHEN 'Well' THEN nomnl_csng_dmtr_qty END
           AS diameter,
       totl_well_csng_dpth_qty AS casing_depth, cur_well_dpth_qty AS well_depth,
       pmp_max_cap_qty AS pump_rate,
       CASE en50_cd WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS pumping_report,
       CASE wtr_qual_mi_cd WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS wq_mi,
       CASE wtr_qual_lp_cd WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS wq_lp,
       CASE wtr_lvl_gw_cd WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS wl_gw,
       county AS station_county, pnt_loc_dsc AS station_location, location_method,
       (SELECT tp_dsc FROM code WHERE tp_id = proj_use_tp_cd) AS project_primary_use,
       (SELECT tp_dsc FROM code WHERE tp_id = proj_use_sub_1_tp_cd) AS project_secondary_use,
       (SELECT tp_dsc FROM code WHERE tp_id = use_lvl_1_tp_cd) AS water_use_level_1,
       (SELECT tp_dsc FROM code WHERE tp_id = use_lvl_2_tp_cd) AS water_use_level_2,
       (SELECT tp_dsc FROM code WHERE tp_id = use_lvl_3_tp_cd) AS water_use_level_3,
       (SELECT tp_dsc FROM code WHERE tp_id = use_lvl_4_tp_cd) AS water_use_level_4,
       m.station_allocation_gpd::VARCHAR AS station_allocation_gpd,
       prmt_wtr_alloc_qty AS project_allocation_gpd,
       new_wtr_alloc_qty AS project_allocation_monthly,
       (SELECT alias_tp_dsc FROM code WHERE tp_id = proj_stg_cd) AS application_status,
       timeline.expir_dt AS expiration_date, bsns_nm AS owner_company_name,
       frst_nm AS owner_first_name, last_nm AS owner_last_name,
       if(p.cur_id <= 7541, p.cur_id, NULL) AS legacy_apnum, lgcy_app_no AS legacy_permit_number,
       inv_id, well_prmt_no AS wps_permit
FROM station_use
JOIN station s USING (stn_id)
JOIN project p USING (cur_id)
JOIN piece USING (cur_id)
JOIN party USING (cur_id)
LEFT JOIN mean_allocation m USING (site_id, proj_wtr_srce_id, stn_id)
LEFT JOIN code kind ON kind.tp_id = stn_tp_cd
WHERE role = 'Applicant'
