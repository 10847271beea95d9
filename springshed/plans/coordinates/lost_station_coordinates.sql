SELECT stn_id, long_no, org_long_no, lat_no, org_lat_no, tp_dsc
FROM station JOIN code ON tp_id = crdnt_cd
WHERE (long_no IS NULL AND org_long_no <> 0) OR (lat_no IS NULL AND org_lat_no <> 0)
