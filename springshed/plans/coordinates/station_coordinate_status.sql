SELECT stn_id, pair, format,
       if(format IS NULL, 'Missing', if(sign IS NULL, 'Invalid', 'Valid')) AS status_format,
       CASE WHEN long_no IS NULL THEN 'Missing' WHEN sign IS NULL THEN 'Invalid: Unknown coord code'
            WHEN sign * long_no < west THEN 'Invalid: Too small'
            WHEN sign * long_no > east THEN 'Invalid: Too large'
            ELSE 'Valid' END AS status_longitude,
       CASE WHEN lat_no IS NULL THEN 'Missing' WHEN sign IS NULL THEN 'Invalid: Unknown coord code'
            WHEN lat_no < south THEN 'Invalid: Too small'
            WHEN lat_no > north THEN 'Invalid: Too large' ELSE 'Valid' END AS status_latitude,
       if(status_longitude = status_latitude, split_part(status_longitude, ':', 1), 'Invalid')
           AS status_pair,
       if(x IS NULL, 'Missing', 'Valid') AS status_shape
FROM (
    SELECT stn_id, 'current' AS pair, format, long_no, lat_no, x FROM station
    UNION ALL SELECT stn_id, 'original', format, org_long_no, org_lat_no, org_x FROM station
)
LEFT JOIN bounds USING (format)
