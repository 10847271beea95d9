WITH shown AS (
    SELECT layer, release_no, record_id, min({x: x, y: y}) FILTER (NOT isnan(x + y)) AS p,
           dense_rank() OVER (PARTITION BY layer ORDER BY release_no) AS place
    FROM layer_releases WHERE layer <> '' AND record_id IS NOT NULL
    GROUP BY layer, release_no, record_id
), compared AS (
    SELECT a.layer, r.release_no, a.record_id, a.release_no AS previous_release_no,
           CASE WHEN b.layer IS NULL THEN 'dropped' WHEN b.p IS NULL THEN 'lost' ELSE 'moved' END
               AS change,
           a.p.x AS x_old, a.p.y AS y_old, b.p.x AS x_new, b.p.y AS y_new,
           sqrt((x_new - x_old) ^ 2 + (y_new - y_old) ^ 2) AS distance_m
    FROM shown a
    JOIN (SELECT DISTINCT layer, release_no, place FROM shown) r
      ON r.layer = a.layer AND r.place = a.place + 1
    LEFT JOIN shown b ON b.layer = a.layer AND b.place = r.place AND b.record_id = a.record_id
    WHERE a.p IS NOT NULL
)
FROM compared WHERE change <> 'moved' OR distance_m >= 0.001
