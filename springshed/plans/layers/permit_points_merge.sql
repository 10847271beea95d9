SELECT cur_id, full_app_no AS permit_number,
       CASE move_status WHEN 'Missing: Old' THEN 'insert' WHEN 'Missing: New' THEN 'delete'
                        WHEN 'Moved' THEN 'update' ELSE 'keep' END AS action,
       if(move_status = 'Same', old_x, x) AS x, if(move_status = 'Same', old_y, y) AS y
FROM permit
WHERE move_status <> 'Missing: Both'
