SELECT s.*, CASE WHEN raw_longitude IS NULL OR raw_latitude IS NULL THEN 'missing ordinate'
                 WHEN s.format IS NULL THEN 'missing format'
                 WHEN s.format NOT IN ('DD', 'DMS', 'UTM') THEN 'unknown format'
                 ELSE 'out of bounds' END AS reason
FROM stored_pair s
ANTI JOIN point p ON raw_x = raw_longitude AND raw_y = raw_latitude AND p.format = s.format
