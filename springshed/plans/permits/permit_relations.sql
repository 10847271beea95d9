SELECT p.cur_id, p.full_app_no AS permit_number, r.relation, other_id,
       o.full_app_no AS other_number,
       CASE WHEN o.cur_id IS NULL THEN 'unknown project' WHEN o.cur_id = p.cur_id THEN 'itself'
            ELSE 'ok' END AS status
FROM (
    SELECT cur_id, 'related' AS relation, rltd_cur_id AS other_id FROM relation
    UNION SELECT cur_id, 'water use', cup_cur_id FROM projects
) r
JOIN project p ON p.cur_id = r.cur_id
LEFT JOIN project o ON o.cur_id = other_id
WHERE other_id IS NOT NULL
