SELECT source, record_id, 'valid UTM' AS reason, raw_longitude, raw_latitude
FROM stored_pair s
JOIN point p ON raw_x = raw_longitude AND raw_y = raw_latitude AND p.format = s.format
WHERE s.format = 'UTM' AND source <> 'application'
UNION
SELECT 'site', site_id, 'unlabelled outside DMS', long_no, lat_no
FROM site
WHERE label IS NULL AND long_no IS NOT NULL AND lat_no IS NOT NULL AND x IS NULL
