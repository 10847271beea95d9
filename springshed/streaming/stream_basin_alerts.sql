SELECT DISTINCT site_id, shape_id AS area_id, cur_id, full_app_no AS project_number, x, y
FROM site JOIN erp_project USING (cur_id) JOIN cover USING (x, y)
WHERE layer = 'basin' AND under_review
