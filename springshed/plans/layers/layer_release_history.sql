WITH shown AS (
    SELECT layer, release_no, record_id, if(isnan(x), NULL, x) AS x, if(isnan(y), NULL, y) AS y
    FROM layer_releases
    WHERE layer <> ''
), offer AS (
    SELECT layer, release_no,
           lag(release_no) OVER in_turn AS last_offer, lead(release_no) OVER in_turn AS next_offer
    FROM (SELECT DISTINCT layer, release_no FROM shown)
    WINDOW in_turn AS (PARTITION BY layer ORDER BY release_no)
), held AS (
    SELECT layer, release_no, record_id, count(*) AS n_rows,
           list_sort(list(x)) AS xs, list_sort(list(y)) AS ys, list_sort(list([x, y])) AS points
    FROM shown
    GROUP BY ALL
), compared AS (
    SELECT *, lag(release_no) OVER in_turn AS last_seen, lead(release_no) OVER in_turn AS next_seen,
           points IS DISTINCT FROM lag(points) OVER in_turn AS differs,
           concat_ws(',', if(xs IS DISTINCT FROM lag(xs) OVER in_turn, 'x', NULL),
                          if(ys IS DISTINCT FROM lag(ys) OVER in_turn, 'y', NULL)) AS fields
    FROM held JOIN offer USING (layer, release_no)
    WINDOW in_turn AS (PARTITION BY layer, record_id ORDER BY release_no)
), numbered AS (
    SELECT *, sum((differs OR last_seen <> last_offer)::INTEGER)
                  OVER (PARTITION BY layer, record_id ORDER BY release_no)::INTEGER AS version_no
    FROM compared
)
SELECT layer, record_id, version_no,
       min(release_no) AS valid_from, last(next_offer ORDER BY release_no) AS valid_to,
       last(CASE WHEN next_seen = next_offer THEN 'update' WHEN next_offer IS NOT NULL THEN 'delete'
            END ORDER BY release_no) AS ended_by,
       min(n_rows) AS row_count,
       if(version_no > 1, first(fields ORDER BY release_no), NULL) AS changed_fields
FROM numbered
GROUP BY layer, record_id, version_no
