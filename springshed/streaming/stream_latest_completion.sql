SELECT stn_id, cmplnc_item_id, cur_id, cmplt_dt, totl_well_dpth_qty, csd_dpth_qty
FROM item
WHERE stn_id IS NOT NULL AND cmplt_dt IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stn_id
    ORDER BY cmplt_dt DESC, cmplnc_item_id DESC, totl_well_dpth_qty DESC NULLS LAST,
             csd_dpth_qty DESC NULLS LAST, cur_id DESC NULLS LAST) = 1
