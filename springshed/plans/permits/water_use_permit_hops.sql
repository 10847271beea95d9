WITH RECURSIVE reached(cur_id, use_cur_id, hops) USING KEY (cur_id) AS (
    SELECT cur_id, cur_id, 0 FROM project WHERE prmt_wtr_alloc_qty IS NOT NULL
    UNION ALL
    SELECT l.cur_id, min(r.use_cur_id), min(r.hops) + 1
    FROM reached r
    JOIN project_link l ON other_id = r.cur_id
    ANTI JOIN recurring.reached seen ON seen.cur_id = l.cur_id
    GROUP BY l.cur_id
)
SELECT cur_id, use_cur_id, hops FROM projects LEFT JOIN reached USING (cur_id)
