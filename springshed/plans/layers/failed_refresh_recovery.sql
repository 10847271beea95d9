SELECT 'after_failure' AS moment, stn_id, org_x AS x, org_y AS y FROM station
UNION ALL SELECT 'after_restart', stn_id, x, y FROM station
