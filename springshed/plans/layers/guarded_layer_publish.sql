WITH RECURSIVE
offer AS (
    SELECT layer, release_no, count(*) AS row_count,
           count(*) FILTER (NOT isnan(x) AND NOT isnan(y)) AS with_point,
           row_number() OVER (PARTITION BY layer ORDER BY release_no) AS turn
    FROM layer_releases
    WHERE layer <> ''
    GROUP BY layer, release_no
),
judged AS (
    SELECT *, NULL::INTEGER AS baseline_release_no, false AS is_held,
           {release_no: release_no, n_rows: row_count, points: with_point} AS visible
    FROM offer
    WHERE turn = 1
    UNION ALL
    SELECT o.*, j.visible.release_no, 10 * o.with_point < 9 * j.visible.points AS falls_short,
           if(falls_short, j.visible,
              {release_no: o.release_no, n_rows: o.row_count, points: o.with_point})
    FROM judged j JOIN offer o ON o.layer = j.layer AND o.turn = j.turn + 1
)
SELECT layer, release_no, row_count, with_point, baseline_release_no,
       if(is_held, 'held', 'published') AS outcome,
       visible.n_rows AS visible_rows, visible.points AS visible_points
FROM judged
