-- Each leg is prolonged without end. It is in a county from every odd crossing to the next one.
WITH leg AS (
    SELECT *, sum(distance) OVER (PARTITION BY cur_id ORDER BY vertex_no) - distance AS start_m
    FROM (
        SELECT cur_id, vertex_no, x, y, lead(x) OVER onward - x AS run,
               lead(y) OVER onward - y AS rise, sqrt(run ^ 2 + rise ^ 2) AS distance
        FROM geodesic_vertex
        WINDOW onward AS (PARTITION BY cur_id ORDER BY vertex_no)
    )
),
crossing AS (
    SELECT cur_id, vertex_no, shape_id AS county_id, start_m, distance,
           run * (y1 - y) - rise * (x1 - x) AS off1, run * (y2 - y) - rise * (x2 - x) AS off2,
           ((x1 - x) * (y2 - y1) - (y1 - y) * (x2 - x1)) / (off2 - off1) * distance AS along
    FROM leg, edge
    WHERE layer = 'county' AND (off1 > 0) <> (off2 > 0)
),
part AS (
    SELECT cur_id, county_id, start_m + greatest(along, 0) AS entry_m,
           start_m + least(lead(along) OVER in_turn, distance) AS exit_m
    FROM crossing
    WINDOW in_turn AS (PARTITION BY cur_id, vertex_no, county_id ORDER BY along)
    QUALIFY row_number() OVER in_turn % 2 = 1 AND exit_m - entry_m > 1e-6
),
numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY cur_id, county_id ORDER BY entry_m) AS piece_no
    FROM (
        SELECT *, coalesce(entry_m - lag(exit_m) OVER (
                      PARTITION BY cur_id, county_id ORDER BY entry_m) > 2e-6, true) AS begins
        FROM part
    )
)
SELECT cur_id, county_id, piece_no::INTEGER AS piece_no, (count(*) + 1)::INTEGER AS n_vertices,
       min(entry_m) AS entry_m, max(exit_m) AS exit_m
FROM numbered
GROUP BY ALL
