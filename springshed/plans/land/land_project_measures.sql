WITH measured AS (
    SELECT shape_id AS objectid, ring_no,
           abs(sum((x1 - x) * (y2 - y) - (x2 - x) * (y1 - y))) / 2 AS enclosed,
           (SELECT count(*) FROM ring_test t
            WHERE t.layer = 'land' AND t.shape_id = r.shape_id AND t.x = r.x AND t.y = r.y
              AND NOT touches AND crossings % 2 = 1) AS nesting,
           sum(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) AS around,
           min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north
    FROM (SELECT *, vertices[1].x AS x, vertices[1].y AS y FROM ring WHERE layer = 'land') r
    JOIN edge USING (layer, shape_id, ring_no)
    GROUP BY r.shape_id, r.ring_no, r.x, r.y
)
SELECT objectid, sum(if(nesting % 2 = 1, -enclosed, enclosed)) AS area_m2,
       sum(around) AS perimeter_m,
       min(west) AS min_x, min(south) AS min_y, max(east) AS max_x, max(north) AS max_y,
       any_value(estimated_proj_size * CASE project_size_units
           WHEN 'Acres' THEN 4046.8564224 WHEN 'Square Feet' THEN 0.09290304
           WHEN 'Square Miles' THEN 2589988.110336 END) / if(area_m2 > 0, area_m2, NULL)
           AS estimate_ratio
FROM land LEFT JOIN measured USING (objectid)
GROUP BY objectid
