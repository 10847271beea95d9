SELECT date_trunc('month', cmplt_dt)::DATE AS month_start, cnty_id, count(*) AS completions,
       min(cmplt_dt) AS first_completion, max(cmplt_dt) AS last_completion
FROM (SELECT DISTINCT cmplnc_item_id, stn_id, cmplt_dt FROM item) LEFT JOIN stations USING (stn_id)
WHERE stn_id IS NOT NULL AND cmplt_dt IS NOT NULL
GROUP BY ALL
