WITH applicant AS (
    SELECT cur_id, arg_min(party, place) AS party
    FROM (
        SELECT cur_id, unnest(parties) AS party, generate_subscripts(parties, 1) AS place
        FROM projects
    )
    JOIN code ON tp_id = party.prty_role_tp_cd AND tp_dsc = 'Applicant'
    GROUP BY cur_id
),
feature AS (
    SELECT layer, cur_id, site_id AS record_id, x, y, true AS is_site, NULL AS fluwid
    FROM site JOIN project USING (cur_id),
         unnest([if(rule_code IN ('40A-44', '62-330'), 'erp', NULL),
                 if(rule_code = '40A-4', 'mssw', NULL),
                 if(prmt_wtr_alloc_qty IS NOT NULL, 'wup_permitted', NULL)]) AS layers(layer)
    WHERE layer IS NOT NULL
    UNION
    SELECT if(tp_dsc = 'Pump', 'wup_surface', 'wup_groundwater'), cur_id, stn_id, x, y, false,
           if(tp_dsc = 'Well', fl_unq_well_id, NULL)
    FROM proj_stations JOIN project USING (cur_id) JOIN station USING (stn_id)
    JOIN code ON tp_id = stn_tp_cd AND tp_dsc IN ('Pump', 'Well')
    WHERE prmt_wtr_alloc_qty IS NOT NULL
)
SELECT layer, cur_id, record_id, x, y,
       nullif(party.frst_nm, '') AS first_name, nullif(party.last_nm, '') AS last_name,
       if(is_site, proj_nm, NULL) AS project_name,
       if(layer <> 'mssw', timeline.expir_dt, NULL) AS expiration_date,
       if(layer = 'mssw', rcvd_dt, NULL) AS appl_received,
       if(is_site, NULL, prmt_wtr_alloc_qty) AS pmtavggpd,
       if(is_site, NULL, tp_dsc) AS primaryuse,
       if(layer = 'wup_surface', new_wtr_alloc_qty, NULL) AS pmtmaxmonthly,
       if(layer = 'wup_groundwater' AND NOT isnan(max_day_alloc_qty), max_day_alloc_qty, NULL)
           AS pmtmaxgpd,
       fluwid
FROM feature
JOIN project USING (cur_id)
LEFT JOIN applicant USING (cur_id)
LEFT JOIN proj_applications USING (cur_id)
LEFT JOIN code ON tp_id = proj_use_tp_cd
