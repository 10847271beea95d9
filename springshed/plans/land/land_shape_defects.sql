SELECT objectid, 0 AS ring_no, 'no shape' AS defect FROM land WHERE coalesce(len(shape), 0) = 0
UNION
SELECT shape_id, ring_no::INT, 'not closed'
FROM ring WHERE layer = 'land' AND vertices[1] <> vertices[-1]
UNION
SELECT shape_id, ring_no::INT, 'too few vertices'
FROM ring WHERE layer = 'land' AND len(list_distinct(vertices)) < 3
UNION
SELECT shape_id, ring_no::INT, 'crosses itself'
FROM edge a JOIN edge b USING (layer, shape_id, ring_no)
WHERE layer = 'land'
  AND abs(((b.x1 - a.x1) * (b.y2 - b.y1) - (b.y1 - a.y1) * (b.x2 - b.x1))
          / ((a.x2 - a.x1) * (b.y2 - b.y1) - (a.y2 - a.y1) * (b.x2 - b.x1)) - 0.5) < 0.5
  AND abs(((b.x1 - a.x1) * (a.y2 - a.y1) - (b.y1 - a.y1) * (a.x2 - a.x1))
          / ((a.x2 - a.x1) * (b.y2 - b.y1) - (a.y2 - a.y1) * (b.x2 - b.x1)) - 0.5) < 0.5
