WITH coded AS (
    SELECT 'projects' AS table_name, fac_rule_id, COLUMNS('_cd$') FROM projects
    UNION ALL BY NAME SELECT 'projects' AS table_name, unnest(parties).prty_role_tp_cd
                             AS prty_role_tp_cd FROM projects
    UNION ALL BY NAME SELECT 'proj_sites' AS table_name, COLUMNS('_cd$') FROM proj_sites
    UNION ALL BY NAME SELECT 'cmplnc_items' AS table_name, COLUMNS('_cd$') FROM cmplnc_items
    UNION ALL BY NAME SELECT 'stations' AS table_name, COLUMNS('_cd$') FROM stations
    UNION ALL BY NAME SELECT 'proj_stations' AS table_name, COLUMNS('_cd$') FROM proj_stations
    UNION ALL BY NAME SELECT 'allocations' AS table_name, COLUMNS('_cd$') FROM allocations
)
SELECT table_name, column_name, value AS code,
       if(tp_id IS NULL, 'unknown code', 'no label') AS problem, count(*) AS row_count
FROM (UNPIVOT coded ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE value)
LEFT JOIN code ON tp_id = value
WHERE tp_dsc IS NULL
  AND column_name NOT IN ('exmpt_cd', 'wrca_cd', 'arc_cd', 'delin_cd', 'en50_cd', 'wtr_qual_mi_cd',
                          'wtr_qual_lp_cd', 'wtr_lvl_gw_cd')
GROUP BY ALL
