WITH choice(cur_id, preference, origin, stn_id, x, y) AS (
    SELECT cur_id, 1, 'station', stn_id, x, y FROM permit
    UNION ALL SELECT cur_id, 2, 'salvaged', stn_id, fit_x, fit_y FROM permit WHERE format IS NULL
    UNION ALL SELECT cur_id, 3, 'other station', stn_id, x, y
              FROM proj_stations JOIN station USING (stn_id) SEMI JOIN permit USING (cur_id)
    UNION ALL SELECT cur_id, 4, 'application', NULL, old_x, old_y FROM permit
    UNION ALL SELECT cur_id, 5, 'none', NULL, NULL, NULL FROM permit
)
SELECT cur_id, origin, stn_id, x, y
FROM choice
WHERE x IS NOT NULL OR origin = 'none'
QUALIFY row_number() OVER (PARTITION BY cur_id ORDER BY preference, stn_id) = 1
