SELECT s.stn_id, coalesce(r.repair, 'none') AS repair, r.x, r.y
FROM station s
LEFT JOIN (FROM repair JOIN point USING (raw_x, raw_y)) r
       ON r.stn_id = s.stn_id AND (r.format = s.format OR r.repair = 'other format')
WHERE s.format IN ('DD', 'DMS', 'UTM') AND long_no IS NOT NULL AND lat_no IS NOT NULL
  AND s.x IS NULL
QUALIFY row_number() OVER (PARTITION BY s.stn_id ORDER BY attempt) = 1
