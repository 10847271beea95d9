WITH regulated AS (
    SELECT fl_unq_well_id AS fluwid, stn_id, inv_id, full_app_no AS project_number,
           org_x AS x, org_y AS y
    FROM station_use JOIN station USING (stn_id) JOIN project USING (cur_id)
    WHERE cur_id IN (SELECT cur_id FROM party WHERE role = 'Applicant')
), fact AS (
    SELECT * EXCLUDE inv_id FROM regulated
    UNION ALL BY NAME
    SELECT fl_unq_well_id AS fluwid, stn_id, full_app_no, cmplt_dt, x, y FROM permit_row
    UNION ALL BY NAME
    SELECT fluwid, inv_id, x, y
    FROM (SELECT DISTINCT fluwid, inv_id FROM regulated) JOIN inventory USING (inv_id)
)
SELECT fluwid, count(DISTINCT stn_id) AS stations,
       count(DISTINCT project_number) AS project_numbers,
       count(DISTINCT full_app_no) AS permit_numbers, max(cmplt_dt) AS last_completion,
       count(inv_id) AS inventory_rows,
       min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM fact WHERE fluwid IS NOT NULL GROUP BY fluwid
