SELECT inv_id, state_id, well_name, x, y
FROM inventory
WHERE inv_id IN (SELECT inv_id FROM stations)
