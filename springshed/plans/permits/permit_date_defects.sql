SELECT DISTINCT field, record_id, strftime(value, '%Y-%m-%d %H:%M:%S') AS value_text,
       if(year(value) < 100, 'before year 100', 'expires before decision') AS defect
FROM (
    SELECT 'dcsn_dt' AS field, cur_id AS record_id, timeline.dcsn_dt AS value, false AS backwards
    FROM projects
    UNION ALL SELECT 'expir_dt', cur_id, timeline.expir_dt, timeline.expir_dt < timeline.dcsn_dt
              FROM projects
    UNION ALL SELECT 'revw_due_dt', cmplnc_item_id, revw_due_dt, false FROM cmplnc_items
)
WHERE year(value) < 100 OR backwards
