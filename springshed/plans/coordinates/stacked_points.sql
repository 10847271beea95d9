SELECT min(stn_id) AS first_stn_id, format, count(DISTINCT stn_id) AS stations,
       count(DISTINCT cur_id) AS projects, x, y
FROM station LEFT JOIN proj_stations USING (stn_id)
WHERE x IS NOT NULL
GROUP BY format, long_no, lat_no, x, y
HAVING count(DISTINCT stn_id) > 1
