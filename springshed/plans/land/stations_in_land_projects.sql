SELECT stn_id, objectid, project_type, x, y
FROM station JOIN cover USING (x, y) JOIN land ON objectid = shape_id
WHERE layer = 'land'
