-- Each project is cut into level strips at every vertex and crossing. No two edges cross within a
-- strip, so the ground between neighbours is a trapezoid. Ordinates count from its corner.
WITH extent AS (
    SELECT shape_id AS objectid,
           min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM edge WHERE layer = 'land' GROUP BY ALL
), outline AS (
    SELECT wma_id, unnest([
        {x1: v[i].x, y1: v[i].y, x2: v[i % len(v) + 1].x, y2: v[i % len(v) + 1].y}
        FOR i IN range(1, len(v) + 1)], recursive := true)
    FROM (
        SELECT wma_id, unnest([[p FOR p IN r IF NOT isnan(p.x + p.y)] FOR r IN shape]) AS v
        FROM wma_areas
    )
), line AS (
    SELECT objectid, wma_id, least(y1, y2) - south AS low, greatest(y1, y2) - south AS high,
           (x2 - x1) / (y2 - y1) AS slope, x1 - west - (y1 - south) * slope AS base
    FROM (
        FROM extent JOIN edge ON layer = 'land' AND shape_id = objectid
        UNION ALL BY NAME
        FROM extent JOIN outline ON greatest(y1, y2) > south AND least(y1, y2) < north
                                AND least(x1, x2) <= east
    )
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
    SELECT objectid, y, height, wma_id, base + slope * (y + height / 2) AS x,
           row_number() OVER (PARTITION BY objectid, y, wma_id ORDER BY x) % 2 * 2 - 1 AS step
    FROM strip JOIN line USING (objectid)
    WHERE low <= y AND y < high
), trapezoid AS (
    SELECT objectid, height * (lead(x) OVER eastward - x) AS area,
           sum(if(wma_id IS NULL, step, 0)) OVER eastward = 1 AS in_project,
           sum(if(wma_id IS NULL, 0, step)) OVER eastward > 0 AS is_managed
    FROM passing
    WINDOW eastward AS (PARTITION BY objectid, y ORDER BY x)
)
SELECT objectid, wma, coalesce(sum(area) FILTER (in_project AND NOT is_managed), 0) AS outside_m2
FROM land LEFT JOIN trapezoid USING (objectid)
GROUP BY ALL
