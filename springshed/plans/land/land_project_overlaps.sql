WITH outline AS (
    FROM edge WHERE layer = 'land'
), meeting(one, other) AS (
    SELECT r.shape_id, c.shape_id
    FROM ring r JOIN cover c ON c.x = vertices[1].x AND c.y = vertices[1].y
    WHERE r.layer = 'land' AND c.layer = 'land'
    UNION
    SELECT a.shape_id, b.shape_id
    FROM outline a
    JOIN outline b ON least(a.x1, a.x2) <= greatest(b.x1, b.x2)
                  AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
    WHERE least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
      AND ((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * ((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
      AND ((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * ((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
)
SELECT DISTINCT a.objectid AS objectid_a, b.objectid AS objectid_b,
       if(list_count([a.schedule_start, a.schedule_end, b.schedule_start, b.schedule_end]) = 4,
          a.schedule_start <= b.schedule_end AND b.schedule_start <= a.schedule_end, NULL)
           AS same_time
FROM meeting
JOIN land a ON a.objectid = least(one, other)
JOIN land b ON b.objectid = greatest(one, other)
WHERE one <> other
