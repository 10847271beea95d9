SELECT stn_id, crdnt_cd AS crdnt_cd_before, coalesce(new_code, crdnt_cd) AS crdnt_cd,
       new_code IS NOT NULL AS updated, long_no, lat_no
FROM station
LEFT JOIN (SELECT tp_dsc, min(tp_id) AS new_code FROM code GROUP BY tp_dsc)
       ON format IS NULL AND tp_dsc = fitting_format
