SELECT full_app_no AS permit_number, stn_id,
       format AS diag_coord_code, old_format AS diag_coord_code_old,
       long_no AS diag_raw_longitude, lat_no AS diag_raw_latitude,
       old_long_no AS diag_raw_longitude_old, old_lat_no AS diag_raw_latitude_old,
       longitude AS diag_longitude, latitude AS diag_latitude,
       old_longitude AS diag_longitude_old, old_latitude AS diag_latitude_old,
       if(format IS NULL, fit_longitude, NULL) AS diag_longitude_salvage,
       if(format IS NULL, fit_latitude, NULL) AS diag_latitude_salvage
FROM permit_row
