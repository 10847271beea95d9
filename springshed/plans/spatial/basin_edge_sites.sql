WITH measured AS (
    SELECT site_id, shape_id, x, y,
           min(CASE WHEN (x - x1) * (x2 - x1) + (y - y1) * (y2 - y1) <= 0
                    THEN sqrt((x - x1) ^ 2 + (y - y1) ^ 2)
                    WHEN (x - x2) * (x1 - x2) + (y - y2) * (y1 - y2) <= 0
                    THEN sqrt((x - x2) ^ 2 + (y - y2) ^ 2)
                    ELSE abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1))
                         / sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) END) AS metres
    FROM site SEMI JOIN erp_project USING (cur_id)
    JOIN edge ON y >= least(y1, y2) - 1001 AND y <= greatest(y1, y2) + 1001
    WHERE layer = 'basin'
    GROUP BY ALL
)
SELECT site_id, shape_id AS area_id, if(metres < 0.001, 0, metres) AS distance_m,
       layer IS NOT NULL AS covered
FROM measured LEFT JOIN (FROM cover WHERE layer = 'basin') USING (shape_id, x, y)
WHERE metres <= 1000
