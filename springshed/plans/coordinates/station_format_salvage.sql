SELECT stn_id, coalesce(fitting_format, 'Invalid') AS inferred_format,
       if(fit_x IS NULL, 'Missing', 'Valid') AS status_shape,
       fit_x AS x, fit_y AS y, fit_longitude AS longitude, fit_latitude AS latitude
FROM station
WHERE format IS NULL AND long_no IS NOT NULL AND lat_no IS NOT NULL
