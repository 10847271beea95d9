-- Each project is cut into level strips at every vertex and crossing of its own edges and those of
-- the later projects near it. The ground between neighbouring edges of a strip is a trapezoid.
WITH stacked AS (
    SELECT objectid,
           row_number() OVER (ORDER BY project_start_date::DATE NULLS FIRST, objectid) AS place
    FROM land
), extent AS (
    SELECT objectid, place, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM stacked JOIN edge ON layer = 'land' AND shape_id = objectid GROUP BY ALL
), line AS (
    SELECT a.objectid, shape_id, least(y1, y2) - a.south AS low, greatest(y1, y2) - a.south AS high,
           (x2 - x1) / (y2 - y1) AS slope, x1 - a.west - (y1 - a.south) * slope AS base
    FROM extent a
    JOIN extent b ON b.place >= a.place AND b.west <= a.east AND a.west <= b.east
                 AND b.south <= a.north AND a.south <= b.north
    JOIN edge ON layer = 'land' AND shape_id = b.objectid
    WHERE y1 <> y2
), strip AS (
    SELECT objectid, y, lead(y) OVER (PARTITION BY objectid ORDER BY y) - y AS height
    FROM (
        SELECT objectid, unnest([low, high]) AS y FROM line
        UNION
        SELECT objectid, (b.base - a.base) / (a.slope - b.slope) AS y
        FROM line a JOIN line b USING (objectid)
        WHERE a.slope > b.slope AND y > greatest(a.low, b.low) AND y < least(a.high, b.high)
    )
), passing AS (
    SELECT objectid, y, height, shape_id, base + slope * (y + height / 2) AS x,
           row_number() OVER (PARTITION BY objectid, y, shape_id ORDER BY x) % 2 * 2 - 1 AS step
    FROM strip JOIN line USING (objectid)
    WHERE low <= y AND y < high
), trapezoid AS (
    SELECT objectid, height * (lead(x) OVER eastward - x) AS area,
           sum(if(shape_id = objectid, step, 0)) OVER eastward = 1 AS in_project,
           sum(if(shape_id = objectid, 0, step)) OVER eastward > 0 AS is_buried
    FROM passing
    WINDOW eastward AS (PARTITION BY objectid, y ORDER BY x)
)
SELECT objectid, project_type,
       coalesce(sum(area) FILTER (in_project AND NOT is_buried), 0) AS latest_m2
FROM land LEFT JOIN trapezoid USING (objectid)
GROUP BY ALL
