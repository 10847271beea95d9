SELECT stn_id, x, y, floor(x / 1000)::BIGINT AS cell_x, floor(y / 1000)::BIGINT AS cell_y
FROM station
