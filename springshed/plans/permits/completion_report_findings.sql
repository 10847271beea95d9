SELECT DISTINCT * FROM (
    SELECT cmplnc_item_id, cur_id, stn_id, unnest([
        if(year(cmplt_dt) >= 100 AND cmplt_dt::DATE < timeline.dcsn_dt::DATE, 'before issue', NULL),
        if(year(timeline.expir_dt) >= 100 AND cmplt_dt::DATE > timeline.expir_dt::DATE,
           'after expiry', NULL),
        if(csd_dpth_qty > totl_well_dpth_qty, 'casing below well', NULL),
        if(est_well_dpth_qty > 0
           AND 4 * abs(totl_well_dpth_qty - est_well_dpth_qty) > est_well_dpth_qty,
           'depth off estimate', NULL)]) AS finding
    FROM item JOIN project USING (cur_id)
    WHERE stn_id IS NOT NULL AND fac_rule_id = 498
)
WHERE finding IS NOT NULL
