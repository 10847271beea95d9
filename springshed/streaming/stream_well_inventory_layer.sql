SELECT inv_id, well_name, well_depth, loc_method, x, y FROM inventory
