SELECT county, item_type, count(*) AS overdue, count(*) FILTER (days <= 90) AS within_90_days,
       count(*) FILTER (days > 365) AS over_a_year, max(days)::INT AS max_age_days
FROM (
    SELECT area_nm AS county, t.tp_dsc AS item_type, cmplnc_item_id,
           DATE '2025-01-01' - min(revw_due_dt)::DATE AS days
    FROM item
    JOIN project USING (cur_id)
    JOIN code stage ON stage.tp_id = item_stg_cd
    LEFT JOIN code t ON t.tp_id = cmplnc_item_tp_cd
    LEFT JOIN area ON area_id = prmry_cnty_id
    WHERE stage.tp_dsc IN ('Open', 'Under Review') AND year(revw_due_dt) BETWEEN 100 AND 2024
    GROUP BY ALL
)
GROUP BY ALL
