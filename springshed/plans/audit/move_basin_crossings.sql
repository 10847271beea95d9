-- Every edge is placed against the whole of each line: how far along its ends lie, and how far off.
WITH placed AS (
    SELECT cur_id, shape_id AS area_id, distance, old_x, old_y,
           x - old_x AS run, y - old_y AS rise,
           ((x1 - old_x) * run + (y1 - old_y) * rise) / distance AS along1,
           ((x2 - old_x) * run + (y2 - old_y) * rise) / distance AS along2,
           run * (y1 - old_y) - rise * (x1 - old_x) AS off1,
           run * (y2 - old_y) - rise * (x2 - old_x) AS off2
    FROM permit, edge
    WHERE move_status = 'Moved' AND layer = 'basin' AND sign(off1) * sign(off2) <= 0
),
contact AS (
    SELECT cur_id, area_id, distance, old_x, old_y, run, rise,
           coalesce(list(along1 + (along2 - along1) * off1 / (off1 - off2))
                    FILTER ((off1 > 0) <> (off2 > 0)), []) AS crossings,
           coalesce(list(list_sort([along1, along2])) FILTER (off1 = off2), []) AS runs
    FROM placed
    GROUP BY ALL
),
part AS (
    SELECT *, lead(stop) OVER (PARTITION BY cur_id, area_id ORDER BY stop) AS next_stop
    FROM (
        SELECT *, unnest(list_distinct([0, distance] || crossings || flatten(runs))) AS stop
        FROM contact
    )
    WHERE stop BETWEEN 0 AND distance
),
judged AS (
    SELECT *, len([c FOR c IN crossings IF c <= stop]) % 2 = 1
              OR len([r FOR r IN runs IF r[1] <= stop AND r[2] >= next_stop]) > 0 AS covered
    FROM part
    WHERE next_stop - stop > 1e-6
),
stretch AS (
    SELECT cur_id, area_id, distance, old_x, old_y, run, rise, gaps,
           min(stop) AS entry_m, max(next_stop) AS exit_m
    FROM (
        SELECT *, count_if(NOT covered) OVER (PARTITION BY cur_id, area_id ORDER BY stop) AS gaps
        FROM judged
    )
    WHERE covered
    GROUP BY ALL
)
SELECT cur_id, area_id,
       (row_number() OVER (PARTITION BY cur_id, area_id ORDER BY entry_m))::INTEGER AS stretch_no,
       entry_m, exit_m, exit_m - entry_m AS length_m,
       old_x + run * entry_m / distance AS entry_x, old_y + rise * entry_m / distance AS entry_y,
       old_x + run * exit_m / distance AS exit_x, old_y + rise * exit_m / distance AS exit_y
FROM stretch
WHERE exit_m - entry_m >= 0.001
