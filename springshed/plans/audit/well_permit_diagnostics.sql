WITH graded AS (
    SELECT r.*, r.format IS NULL AND long_no IS NOT NULL AND lat_no IS NOT NULL AS candidate,
           n.format IS NOT NULL AS known, o.format IS NOT NULL AS old_known,
           [CASE WHEN a.value IS NULL THEN 'Missing'
                 WHEN a.low IS NULL THEN 'Invalid: Unknown coord code'
                 WHEN a.value < a.low THEN 'Invalid: Too small'
                 WHEN a.value > a.high THEN 'Invalid: Too large' ELSE 'Valid' END
            FOR a IN [{value: long_no * coalesce(n.sign, 1), low: n.west, high: n.east},
                      {value: lat_no, low: n.south, high: n.north},
                      {value: old_long_no * coalesce(o.sign, 1), low: o.west, high: o.east},
                      {value: old_lat_no, low: o.south, high: o.north}]] AS grade
    FROM permit_row r
    LEFT JOIN bounds n ON n.format = r.format
    LEFT JOIN bounds o ON o.format = r.old_format
)
SELECT full_app_no AS permit_number, stn_id, x, y, old_x AS x_old, old_y AS y_old,
       if(candidate, fit_x, NULL) AS x_salvage, if(candidate, fit_y, NULL) AS y_salvage,
       format AS diag_coord_code, old_format AS diag_coord_code_old,
       if(candidate, coalesce(fitting_format, 'Invalid'), NULL) AS diag_coord_code_salvage,
       if(x IS NULL, 'Missing', 'Valid') AS diag_status_shape,
       if(old_x IS NULL, 'Missing', 'Valid') AS diag_status_shape_old,
       if(candidate, if(fit_x IS NULL, 'Missing', 'Valid'), NULL) AS diag_status_shape_salvage,
       if(grade[1] = grade[2], split_part(grade[1], ':', 1), 'Invalid') AS diag_status_ll,
       if(grade[3] = grade[4], split_part(grade[3], ':', 1), 'Invalid') AS diag_status_ll_old,
       grade[1] AS diag_status_longitude, grade[2] AS diag_status_latitude,
       grade[3] AS diag_status_longitude_old, grade[4] AS diag_status_latitude_old,
       if(format IS NULL, 'Missing', if(known, 'Valid', 'Invalid')) AS diag_status_coord_code,
       if(old_format IS NULL, 'Missing', if(old_known, 'Valid', 'Invalid'))
           AS diag_status_coord_code_old,
       if(candidate, if(fit_x IS NULL, 'Invalid', 'Valid'), NULL) AS diag_status_coord_code_salvage,
       move_status AS diag_status_move,
       if(move_status = 'Same', 0, distance) AS diag_move_distance,
       if(move_status = 'Moved', round(direction)::BIGINT, NULL) AS diag_move_bearing
FROM graded
