-- The record sets that the other SQL files start from, as the body of a WITH RECURSIVE clause.
code AS (
    SELECT tp_id, nullif(COLUMNS('_nm$|_dsc$'), '') FROM code_dict
),
area AS (
    SELECT area_id, kind, nullif(area_nm, '') AS area_nm, shape FROM areas
),
project AS (
    SELECT p.*, f.tp_dsc AS format, r.tp_dsc AS rule_code, r.alias_tp_dsc AS rule_description
    FROM (
        SELECT cur_id, offcl_id, fac_rule_id, prmry_cnty_id, cup_cur_id, dep_lic_no,
               timeline, parties, related, COLUMNS('_cd$'),
               nullif(COLUMNS('_nm$|_txt$|_app_no$|prcl_id'), ''),
               nullif(COLUMNS('_qty$|_val$|long_no|lat_no')::TEXT, 'nan')::DOUBLE
        FROM projects
    ) p
    LEFT JOIN code f ON f.tp_id = p.crdnt_cd
    LEFT JOIN code r ON r.tp_id = p.fac_rule_id
),
station_use AS (
    SELECT COLUMNS('_id$|_cd$'), nullif(COLUMNS('_nm$|_no$'), ''),
           nullif(COLUMNS('^pmp_')::TEXT, 'nan')::DOUBLE
    FROM proj_stations
),
item AS (
    SELECT COLUMNS('_id$|_cd$|_dt$'), nullif(COLUMNS('_qty$')::TEXT, 'nan')::DOUBLE
    FROM cmplnc_items
),
allocation AS (
    SELECT * REPLACE (nullif(alloc_qty::TEXT, 'nan')::DOUBLE AS alloc_qty) FROM allocations
),
land AS (
    SELECT objectid, region, estimated_months, schedule_start, schedule_end, deadline, shape,
           COLUMNS('_date$'), nullif(COLUMNS('_cost$|_size$')::TEXT, 'nan')::DOUBLE,
           nullif(COLUMNS(* EXCLUDE (
               objectid, region, estimated_months, schedule_start, schedule_end, deadline, shape,
               project_start_date, project_end_date, last_review_date,
               estimated_cost, actual_cost, estimated_proj_size)), '')
    FROM land_projects
),

-- Every stored pair and every single repair of a station's, projected if any format fits it.
bounds(format, sign, west, east, south, north) AS (
    VALUES ('DD', 1, -89.3e0, -82.0e0, 28.1e0, 32.4e0),
           ('DMS', -1, -891800, -820000, 280600, 322400),
           ('UTM', 1, 278384, 970683, 3113692, 3592337)
),
repair AS (
    SELECT stn_id, unnest([
        {attempt: 1, repair: 'swap', raw_x: lat_no, raw_y: long_no},
        {attempt: 2, repair: 'negate longitude', raw_x: -long_no, raw_y: lat_no},
        {attempt: 3, repair: 'negate latitude', raw_x: long_no, raw_y: -lat_no},
        {attempt: 4, repair: 'negate both', raw_x: -long_no, raw_y: -lat_no},
        {attempt: 5, repair: 'longitude times 10', raw_x: long_no * 10, raw_y: lat_no},
        {attempt: 6, repair: 'latitude times 10', raw_x: long_no, raw_y: lat_no * 10},
        {attempt: 7, repair: 'longitude over 10', raw_x: long_no / 10, raw_y: lat_no},
        {attempt: 8, repair: 'latitude over 10', raw_x: long_no, raw_y: lat_no / 10},
        {attempt: 9, repair: 'other format', raw_x: long_no, raw_y: lat_no}
    ], recursive := true)
    FROM stations
),
fitting_pair AS (
    SELECT raw_x, raw_y, format
    FROM (
        SELECT raw_x, raw_y FROM repair
        UNION SELECT org_long_no, org_lat_no FROM stations
        UNION SELECT long_no, lat_no FROM projects
        UNION SELECT long_no, lat_no FROM proj_sites
        UNION SELECT longitude, latitude FROM well_inv
    )
    JOIN bounds ON sign * raw_x > west AND sign * raw_x < east AND raw_y > south AND raw_y < north
),
ellipsoid AS (
    SELECT 1 / (2 * 298.257222101e0 - 1) AS n,
           2 * sqrt(n) / (1 + n) AS e,
           0.9996e0 * 6378137 * (1 + n ^ 2 / 4 + n ^ 4 / 64) / (1 + n) AS radius,
           [n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180,
            13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440,
            61 * n ^ 3 / 240 - 103 * n ^ 4 / 140, 49561 * n ^ 4 / 161280] AS alpha,
           [n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96 - n ^ 4 / 360,
            n ^ 2 / 48 + n ^ 3 / 15 - 437 * n ^ 4 / 1440,
            17 * n ^ 3 / 480 - 37 * n ^ 4 / 840, 4397 * n ^ 4 / 161280] AS beta,
           [2 * n - 2 * n ^ 2 / 3 - 2 * n ^ 3 + 116 * n ^ 4 / 45,
            7 * n ^ 2 / 3 - 8 * n ^ 3 / 5 - 227 * n ^ 4 / 45,
            56 * n ^ 3 / 15 - 136 * n ^ 4 / 35, 4279 * n ^ 4 / 630] AS delta
),
angular_point AS (
    SELECT raw_x, raw_y, format,
           if(format = 'DD', raw_x,
              -(floor(raw_x / 10000) + floor(raw_x / 100) % 100 / 60 + raw_x % 100 / 3600))
               AS longitude,
           if(format = 'DD', raw_y,
              floor(raw_y / 10000) + floor(raw_y / 100) % 100 / 60 + raw_y % 100 / 3600)
               AS latitude,
           sinh(atanh(sin(radians(latitude))) - e * atanh(e * sin(radians(latitude)))) AS t,
           atan2(t, cos(radians(longitude + 87))) AS xi,
           atanh(sin(radians(longitude + 87)) / sqrt(1 + t * t)) AS eta,
           radius, alpha
    FROM fitting_pair, ellipsoid
    WHERE format <> 'UTM'
),
metric_point AS (
    SELECT raw_x, raw_y, format, delta,
           xi - list_sum([beta[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN range(1, 5)])
               AS north,
           eta - list_sum([beta[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN range(1, 5)])
               AS east
    FROM (
        SELECT *, raw_y / radius AS xi, (raw_x - 500000) / radius AS eta
        FROM fitting_pair, ellipsoid
        WHERE format = 'UTM'
    )
),
point AS MATERIALIZED (
    SELECT raw_x, raw_y, format, longitude, latitude,
           500000 + radius * (eta + list_sum(
               [alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN range(1, 5)])) AS x,
           radius * (xi + list_sum(
               [alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN range(1, 5)])) AS y
    FROM angular_point
    UNION ALL
    SELECT raw_x, raw_y, format, degrees(atan2(sinh(east), cos(north))) - 87,
           degrees(chi + list_sum([delta[j] * sin(2 * j * chi) FOR j IN range(1, 5)])),
           raw_x, raw_y
    FROM (SELECT *, asin(sin(north) / cosh(east)) AS chi FROM metric_point)
),

station AS (
    SELECT s.*, f.tp_dsc AS format, c.x, c.y, c.longitude, c.latitude, o.x AS org_x, o.y AS org_y,
           fit.format AS fitting_format, fit.x AS fit_x, fit.y AS fit_y,
           fit.longitude AS fit_longitude, fit.latitude AS fit_latitude,
           county.area_nm AS county, m.tp_dsc AS method,
           CASE WHEN upper(m.tp_dsc) IN ('GPS1', 'GPS2', 'GPS3', 'GPS3S', 'GPS4') THEN 'GPS'
                WHEN upper(m.tp_dsc) = 'DIGITIZE' THEN 'Digitize'
                WHEN upper(m.tp_dsc)
                     IN ('CONTROL SURVEY', 'RESOURCE SURVEY', 'MAP', 'OTHER/UNKNOWN')
                THEN 'Other' END AS location_method
    FROM (
        SELECT stn_id, inv_id, cnty_id, sect_id, COLUMNS('_cd$'),
               nullif(COLUMNS('_no$|_qty$')::TEXT, 'nan')::DOUBLE,
               nullif(COLUMNS('fl_unq_well_id|stn_nm|pnt_loc_dsc|twnshp_id|rng_id'), '')
        FROM stations
    ) s
    LEFT JOIN code f ON f.tp_id = s.crdnt_cd
    LEFT JOIN code m ON m.tp_id = s.mthd_dtrmn_cd
    LEFT JOIN area county ON county.area_id = s.cnty_id
    LEFT JOIN point c ON c.raw_x = s.long_no AND c.raw_y = s.lat_no AND c.format = f.tp_dsc
    LEFT JOIN point o ON o.raw_x = s.org_long_no AND o.raw_y = s.org_lat_no AND o.format = f.tp_dsc
    LEFT JOIN point fit ON fit.raw_x = s.long_no AND fit.raw_y = s.lat_no
),
site AS (
    SELECT site_id, cur_id, nullif(loc_dsc, '') AS loc_dsc,
           nullif(long_no::TEXT, 'nan')::DOUBLE AS long_no,
           nullif(lat_no::TEXT, 'nan')::DOUBLE AS lat_no,
           f.tp_dsc AS label, coalesce(f.tp_dsc, 'DMS') AS format, x, y
    FROM proj_sites s
    LEFT JOIN code f ON f.tp_id = s.crdnt_cd
    LEFT JOIN point ON raw_x = s.long_no AND raw_y = s.lat_no
                   AND point.format = coalesce(f.tp_dsc, 'DMS')
),
inventory AS (
    SELECT x, y, inv_id, nullif(site_id, '') AS site_id, nullif(site_type, '') AS site_type,
           nullif(COLUMNS('_name$'), ''),
           depth_of_well AS well_depth, depth_of_casing AS casing_depth, use_permit,
           nullif(construction_permit, '') AS cps_permit, nullif(state_id, '') AS state_id,
           nullif(spcap::TEXT, 'nan')::DOUBLE AS spcap, calc_trans,
           CASE WHEN loc_method IN (1, 8) THEN 'GIS' WHEN loc_method IN (2, 3) THEN 'GPS'
                WHEN loc_method BETWEEN 0 AND 7 THEN 'Other' END AS loc_method
    FROM well_inv w
    LEFT JOIN point ON raw_x = w.longitude AND raw_y = w.latitude AND format = 'DMS'
),
stored_pair(source, record_id, format, raw_longitude, raw_latitude) AS (
    SELECT 'site', site_id, format, long_no, lat_no FROM site
    UNION ALL SELECT 'station', stn_id, format, long_no, lat_no FROM station
    UNION ALL SELECT 'station_original', stn_id, format, org_long_no, org_lat_no FROM station
    UNION ALL SELECT 'application', cur_id, format, long_no, lat_no
              FROM project WHERE fac_rule_id = 498
    UNION ALL SELECT 'inventory', inv_id, 'DMS', nullif(longitude::TEXT, 'nan')::DOUBLE,
                     nullif(latitude::TEXT, 'nan')::DOUBLE FROM well_inv
),

party AS (
    SELECT cur_id, tp_dsc AS role, nullif(COLUMNS('bsns_nm|frst_nm|last_nm'), '')
    FROM (SELECT cur_id, unnest(parties, recursive := true) FROM projects)
    LEFT JOIN code ON tp_id = prty_role_tp_cd
),
relation AS (
    SELECT cur_id, rltd_cur_id, nullif(rltd_txt, '') AS rltd_txt
    FROM (SELECT cur_id, unnest(related, recursive := true) FROM projects)
),
project_link AS (
    SELECT * FROM (
        SELECT cur_id, rltd_cur_id AS other_id FROM relation
        UNION SELECT cur_id, cup_cur_id FROM projects
    )
    WHERE other_id IN (SELECT cur_id FROM projects)
),
raw_piece AS (
    SELECT cur_id,
           regexp_extract(full_app_no, '^([^-]*)-', 1) AS permit_type,
           regexp_extract(full_app_no, '^[^-]*-([^-]*)-', 1) AS county_fips,
           regexp_extract(full_app_no, '^[^-]*-[^-]*-([^-]*)-', 1) AS official_permit_number,
           regexp_replace(full_app_no, '^[^-]*-[^-]*-[^-]*-', '') AS sequence_number
    FROM project
),
piece AS (
    SELECT cur_id, nullif(regexp_extract(COLUMNS(* EXCLUDE cur_id), '(?s)^.{1,8}$'), '')
    FROM raw_piece
),
erp_project AS (
    SELECT *, rule_description NOT IN ('ERP Permit Determination/Exemption',
                                       'Forestry Authorization') AS under_review
    FROM project
    WHERE rule_code IN ('40A-4', '40A-44', '62-330')
),
permit AS (
    SELECT p.* EXCLUDE (crdnt_cd, long_no, lat_no, format), s.*, stage.alias_tp_dsc AS status,
           p.format AS old_format, p.long_no AS old_long_no, p.lat_no AS old_lat_no,
           o.x AS old_x, o.y AS old_y, o.longitude AS old_longitude, o.latitude AS old_latitude,
           sqrt((s.x - o.x) ^ 2 + (s.y - o.y) ^ 2) AS distance,
           (degrees(atan2(s.x - o.x, s.y - o.y)) + 360) % 360 AS direction,
           CASE WHEN s.x IS NULL AND o.x IS NULL THEN 'Missing: Both'
                WHEN s.x IS NULL THEN 'Missing: New' WHEN o.x IS NULL THEN 'Missing: Old'
                WHEN distance < 0.001 THEN 'Same' ELSE 'Moved' END AS move_status
    FROM project p
    JOIN code stage ON stage.tp_id = p.proj_stg_cd
    JOIN code advice ON advice.tp_id = p.proj_rcmmd_cd
    JOIN (SELECT cur_id, min(stn_id) AS stn_id FROM proj_stations GROUP BY cur_id) l USING (cur_id)
    JOIN station s ON s.stn_id = l.stn_id
    LEFT JOIN point o ON o.raw_x = p.long_no AND o.raw_y = p.lat_no AND o.format = p.format
    WHERE fac_rule_id = 498 AND timeline IS NOT NULL AND stage.tp_dsc <> 'RESC'
      AND advice.tp_dsc NOT IN ('Administrative Denial', 'Substantive Denial', 'Withdrawn')
),
permit_row AS (
    SELECT permit.*, rltd_cur_id, rltd_txt, cmplt_dt, totl_well_dpth_qty, csd_dpth_qty
    FROM permit
    LEFT JOIN relation USING (cur_id)
    LEFT JOIN item USING (cur_id, stn_id)
),
permit_layer_row AS (
    SELECT x, y, full_app_no AS permit_number, lgcy_app_no AS legacy_permit_number,
           (SELECT full_app_no FROM project WHERE cur_id = r.rltd_cur_id) AS related_permit_1,
           rltd_txt AS related_permit_2,
           (SELECT tp_dsc FROM code WHERE tp_id = app_tp_cd) AS job_type,
           status, offcl_id AS official_id, timeline.dcsn_dt AS issue_date,
           timeline.expir_dt AS expiration_date, cmplt_dt AS completion_date,
           CASE coalesce(exmpt_cd, 0) WHEN 0 THEN 'No' WHEN 1 THEN 'Yes'
                ELSE 'Unknown' END AS exemption,
           ownr_frst_nm AS owner_first, ownr_last_nm AS owner_last,
           (SELECT tp_dsc FROM code WHERE tp_id = well_use_cd) AS well_use,
           prmry_csng_dmtr_qty AS diameter,
           est_well_dpth_qty AS appl_well_depth, est_csng_dpth_qty AS appl_casing_depth,
           totl_well_dpth_qty AS wcr_well_depth, csd_dpth_qty AS wcr_casing_depth,
           top_opn_intrvl_dpth_val AS open_hole_from, btm_opn_intrvl_dpth_val AS open_hole_to,
           top_scrn_intrvl_dpth_val AS screen_from, btm_scrn_intrvl_dpth_val AS screen_to,
           loc_frst_addr_txt AS well_street, loc_scnd_addr_txt AS well_street_2,
           loc_city_nm AS well_city, county AS well_county, prcl_id AS parcel_id,
           latitude, longitude, twnshp_id AS township, rng_id AS range, sect_id AS section,
           (SELECT full_app_no FROM project WHERE cur_id = r.cup_cur_id) AS cu_permit,
           fl_unq_well_id AS fluwid, location_method,
           dep_lic_no AS contractor_license, cntrctr_nm AS contractor_name,
           CASE wrca_cd WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS wrca,
           CASE coalesce(arc_cd, 0) WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS arc,
           (SELECT tp_dsc FROM code WHERE tp_id = grout_ln_tp_cd) AS grout_line,
           (SELECT tp_dsc FROM code WHERE tp_id = well_constr_mthd_cd) AS construction_method,
           CASE delin_cd WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS w62_524,
           stn_id
    FROM permit_row r
),
distinct_site_row AS (
    SELECT DISTINCT site.long_no, site.lat_no,
           x, y, site_id, p.cur_id AS permit_number, full_app_no AS project_number,
           piece.* EXCLUDE cur_id, stage.alias_tp_dsc AS application_status,
           rule_code, rule_description, proj_nm AS project_name, area_nm AS project_county,
           loc_dsc AS site_location, role AS party_role, bsns_nm AS party_company_name,
           frst_nm AS party_first_name, last_nm AS party_last_name,
           if(year(timeline.expir_dt) >= 100, timeline.expir_dt, NULL) AS expiration_date,
           if(year(timeline.dcsn_dt) >= 100, timeline.dcsn_dt, NULL) AS issue_date,
           if(year(revw_due_dt) >= 100, revw_due_dt::DATE::TIMESTAMP, NULL) AS review_date,
           lgcy_app_no AS legacy_permit_number, cmplnc_item_id AS item_number,
           item_type.tp_dsc AS item_type, item_stage.tp_dsc AS item_stage
    FROM site
    JOIN erp_project p USING (cur_id)
    JOIN piece USING (cur_id)
    LEFT JOIN party USING (cur_id)
    LEFT JOIN item USING (cur_id)
    LEFT JOIN area ON area_id = prmry_cnty_id
    LEFT JOIN code stage ON stage.tp_id = proj_stg_cd
    LEFT JOIN code item_type ON item_type.tp_id = cmplnc_item_tp_cd
    LEFT JOIN code item_stage ON item_stage.tp_id = item_stg_cd
),
site_row AS (
    SELECT * EXCLUDE (long_no, lat_no) FROM distinct_site_row
),
mean_allocation AS (
    SELECT site_id, proj_wtr_srce_id, stn_id, COLUMNS('^use_lvl'), count(alloc_qty) AS amounts,
           round(avg(alloc_qty))::BIGINT AS station_allocation_gpd
    FROM allocation
    GROUP BY ALL
),

-- Shapes as edges, and which shapes cover which points, by a ray against all of their edges.
ring AS (
    SELECT layer, shape_id, generate_subscripts(shape, 1) AS ring_no,
           unnest([[v FOR v IN coalesce(r, []) IF NOT isnan(v.x + v.y)] FOR r IN shape]) AS vertices
    FROM (
        SELECT kind AS layer, area_id AS shape_id, shape FROM areas
        UNION ALL SELECT 'land', objectid, shape FROM land_projects
    )
),
edge AS MATERIALIZED (
    SELECT layer, shape_id, ring_no, e.a.x AS x1, e.a.y AS y1, e.b.x AS x2, e.b.y AS y2
    FROM (
        SELECT layer, shape_id, ring_no,
               unnest([{a: vertices[i], b: vertices[i % len(vertices) + 1]}
                       FOR i IN range(1, len(vertices) + 1)]) AS e
        FROM ring
    )
),
probe AS (
    SELECT x, y FROM point
    UNION SELECT vertices[1].x, vertices[1].y FROM ring
),
ring_test AS (
    SELECT layer, shape_id, ring_no, x, y,
           bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                   AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches,
           count(*) FILTER ((y1 > y) <> (y2 > y)
                            AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) AS crossings
    FROM probe JOIN edge ON y >= least(y1, y2) AND y <= greatest(y1, y2)
    GROUP BY ALL
),
cover AS (
    SELECT layer, shape_id, x, y
    FROM ring_test
    GROUP BY ALL
    HAVING bool_or(touches) OR sum(crossings) % 2 = 1
),
square AS (
    SELECT layer, shape_id, cell_x, unnest(grid_rows) AS cell_y
    FROM (
        SELECT layer, shape_id,
               unnest(generate_series(min(x1)::BIGINT // 1000 - 2, max(x1)::BIGINT // 1000))
                   AS cell_x,
               generate_series(min(y1)::BIGINT // 1000 - 2, max(y1)::BIGINT // 1000) AS grid_rows
        FROM edge
        WHERE layer IN ('basin', 'land')
        GROUP BY layer, shape_id
    )
),
grid_cover AS (
    SELECT s.layer, s.shape_id, cell_x, cell_y,
           bool_or(least(x1, x2) <= x + 500 AND greatest(x1, x2) >= x - 500
                   AND abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1))
                       <= 500 * (abs(x2 - x1) + abs(y2 - y1))) AS on_outline
    FROM (SELECT *, cell_x * 1000 + 500 AS x, cell_y * 1000 + 500 AS y FROM square) s
    JOIN edge e ON e.layer = s.layer AND e.shape_id = s.shape_id
               AND least(y1, y2) <= y + 500 AND greatest(y1, y2) >= y - 500
    GROUP BY ALL
    HAVING on_outline
        OR count(*) FILTER ((y1 > y) <> (y2 > y)
                            AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
),

-- Each map sheet, of one tract or of all, is cut into level strips at every vertex and crossing of
-- its land projects, and those into trapezoids. The sheet's own two sides have no objectid.
sheet_project AS (
    SELECT objectid,
           {by_tract: by_tract, tract: if(by_tract, tract, NULL), x: sheet_x, y: sheet_y} AS sheet
    FROM (
        SELECT shape_id AS objectid,
               generate_series(floor(min(x1) / 2000)::BIGINT, floor(max(x1) / 2000)::BIGINT) AS xs,
               generate_series(floor(min(y1) / 2000)::BIGINT, floor(max(y1) / 2000)::BIGINT) AS ys
        FROM edge WHERE layer = 'land' GROUP BY ALL
    ) JOIN land USING (objectid), unnest(xs) AS a(sheet_x), unnest(ys) AS b(sheet_y),
      unnest([true, false]) AS c(by_tract)
),
sheet_line AS (
    SELECT sheet, objectid,
           least(y1, y2) - sheet.y * 2000 AS low, greatest(y1, y2) - sheet.y * 2000 AS high,
           (x2 - x1) / (y2 - y1) AS slope,
           x1 - sheet.x * 2000 - (y1 - sheet.y * 2000) * slope AS base
    FROM sheet_project JOIN edge ON layer = 'land' AND shape_id = objectid
    WHERE y1 <> y2
    UNION ALL
    SELECT DISTINCT sheet, NULL, 0, 2000, 0, unnest([0, 2000]) FROM sheet_project
),
sheet_strip AS (
    SELECT sheet, y, lead(y) OVER (PARTITION BY sheet ORDER BY y) - y AS height
    FROM (
        SELECT sheet, unnest([low, high]) AS y FROM sheet_line
        UNION
        SELECT sheet, (b.base - a.base) / (a.slope - b.slope) AS y
        FROM sheet_line a JOIN sheet_line b USING (sheet)
        WHERE a.slope > b.slope AND y > greatest(a.low, b.low) AND y < least(a.high, b.high)
    )
),
sheet_trapezoid AS (
    SELECT sheet, height * (lead(x) OVER eastward - x) AS area,
           sum(if(objectid IS NULL, 0, step)) OVER eastward AS n_projects
    FROM (
        SELECT sheet, y, height, objectid, base + slope * (y + height / 2) AS x,
               row_number() OVER (PARTITION BY sheet, y, objectid ORDER BY x) % 2 * 2 - 1 AS step
        FROM sheet_strip JOIN sheet_line USING (sheet)
        WHERE low <= y AND y < high
    )
    WINDOW eastward AS (PARTITION BY sheet, y ORDER BY x)
    QUALIFY sum(if(objectid IS NULL, step, 0)) OVER eastward = 1
),

-- Vincenty's inverse and direct formulas, each iterated a fixed number of times.
geodesic_guess AS (
    SELECT cur_id, full_app_no AS permit_number, old_longitude, 1 / 298.257222101e0 AS f,
           atan((1 - f) * tan(radians(old_latitude))) AS u1,
           atan((1 - f) * tan(radians(latitude))) AS u2,
           radians(longitude - old_longitude) AS apart,
           0 AS step, apart AS turn, 0e0 AS heading, 0e0 AS arc, 0e0 AS arc1, 0e0 AS s0, 0e0 AS c
    FROM permit
    WHERE move_status = 'Moved'
    UNION ALL
    SELECT cur_id, permit_number, old_longitude, f, u1, u2, apart, step + 1,
           apart + (1 - w) * f * sine * (s + w * sin(s) * (
               cos(2 * s1 + s) + w * cos(s) * cos(4 * s1 + 2 * s))),
           h, s, s1, sine, w
    FROM (
        SELECT *, cos(u2) * sin(turn) AS east,
               sin(u2 - u1) + 2 * sin(u1) * cos(u2) * sin(turn / 2) ^ 2 AS north,
               atan2(east, north) AS h,
               atan2(sqrt(east ^ 2 + north ^ 2),
                     sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn)) AS s,
               atan2(tan(u1), cos(h)) AS s1, cos(u1) * sin(h) AS sine,
               f / 16 * (1 - sine ^ 2) * (4 + f * (1 + 3 * sine ^ 2)) AS w
        FROM geodesic_guess
        WHERE step < 8
    )
),
geodesic AS (
    SELECT *, (1 - s0 ^ 2) * (1 / (1 - f) ^ 2 - 1) AS k,
           6378137 * (1 - f) * (1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k)))) AS a,
           k / 1024 * (256 + k * (-128 + k * (74 - 47 * k))) AS b,
           cos(2 * arc1 + arc) AS m,
           a * (arc - b * sin(arc) * (m + b / 4 * (cos(arc) * (2 * m ^ 2 - 1)
                - b / 6 * m * (4 * sin(arc) ^ 2 - 3) * (4 * m ^ 2 - 3)))) AS length_m,
           ceil(length_m / 1000)::INTEGER AS parts
    FROM geodesic_guess
    WHERE step = 8
),
geodesic_walk AS (
    SELECT cur_id, vertex_no, arc1, b, length_m * vertex_no / parts / a AS plain, 0 AS step,
           plain AS s
    FROM (SELECT *, unnest(generate_series(0, parts))::INTEGER AS vertex_no FROM geodesic)
    UNION ALL
    SELECT cur_id, vertex_no, arc1, b, plain, step + 1,
           plain + b * sin(s) * (m + b / 4 * (cos(s) * (2 * m ^ 2 - 1)
                 - b / 6 * m * (4 * sin(s) ^ 2 - 3) * (4 * m ^ 2 - 3)))
    FROM (SELECT *, cos(2 * arc1 + s) AS m FROM geodesic_walk WHERE step < 6)
),
geodesic_place AS (
    SELECT cur_id, vertex_no, permit_number, length_m, heading, radius, alpha,
           old_longitude + degrees(
               atan2(sin(s) * sin(heading), cos(u1) * cos(s) - sin(u1) * sin(s) * cos(heading))
               - (1 - c) * f * s0 * (s + c * sin(s) * (
                   cos(2 * arc1 + s) + c * cos(s) * cos(4 * arc1 + 2 * s)))) AS longitude,
           degrees(atan2(
               sin(u1) * cos(s) + cos(u1) * sin(s) * cos(heading),
               (1 - f) * sqrt(s0 ^ 2 + (sin(u1) * sin(s) - cos(u1) * cos(s) * cos(heading)) ^ 2)
           )) AS latitude,
           sinh(atanh(sin(radians(latitude))) - e * atanh(e * sin(radians(latitude)))) AS t,
           atan2(t, cos(radians(longitude + 87))) AS xi,
           atanh(sin(radians(longitude + 87)) / sqrt(1 + t * t)) AS eta
    FROM (SELECT cur_id, vertex_no, s FROM geodesic_walk WHERE step = 6)
    JOIN geodesic USING (cur_id), ellipsoid
),
geodesic_vertex AS (
    SELECT cur_id, vertex_no, permit_number,
           500000 + radius * (eta + list_sum(
               [alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN range(1, 5)])) AS x,
           radius * (xi + list_sum(
               [alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN range(1, 5)])) AS y,
           longitude, latitude, length_m, (degrees(heading) + 360) % 360 AS azimuth
    FROM geodesic_place
),

entry AS (
    SELECT id, tier, upper(nullif(COLUMNS('_name$'), '')),
           nullif(description, '') AS description, nullif(comments, '') AS comments
    FROM catalog_columns
),
mapping AS (
    SELECT from_id, to_id, min(nullif(l.comments, '')) AS mapping_comments
    FROM catalog_links l
    JOIN entry a ON a.id = from_id
    JOIN entry b ON b.id = to_id
    WHERE (a.tier = 'legacy' AND b.tier = 'hosted') OR (a.tier = 'hosted' AND b.tier = 'derived')
    GROUP BY ALL
)
