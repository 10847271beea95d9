SELECT l.*, x, y
FROM (
    SELECT cur_id, min(stn_id) AS stn_id, count(DISTINCT stn_id) AS stations
    FROM proj_stations SEMI JOIN stations USING (stn_id)
    GROUP BY cur_id
) l
JOIN station USING (stn_id)
