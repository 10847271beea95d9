SELECT stn_id,
       CASE WHEN x IS NULL AND org_x IS NULL THEN 'Missing: Both' WHEN x IS NULL THEN 'Missing: New'
            WHEN org_x IS NULL THEN 'Missing: Old' WHEN metres < 0.001 THEN 'Same'
            ELSE 'Moved' END AS status,
       if(metres < 0.001, 0, metres) AS distance_m,
       if(metres >= 0.001, round((degrees(atan2(x - org_x, y - org_y)) + 360) % 360)::BIGINT, NULL)
           AS bearing
FROM (SELECT *, sqrt((x - org_x) ^ 2 + (y - org_y) ^ 2) AS metres FROM station)
