SELECT source, record_id, p.format AS route, x, y, longitude, latitude
FROM stored_pair s
LEFT JOIN point p ON raw_x = raw_longitude AND raw_y = raw_latitude AND p.format = s.format
