SELECT dep_lic_no, min(cntrctr_nm) AS contractor_name, count(*) AS permits, count(x) AS located,
       count(done) AS completed,
       median(done::DATE - timeline.dcsn_dt::DATE) FILTER (year(timeline.dcsn_dt) >= 100)
           AS median_days
FROM (
    SELECT *, (SELECT min(cmplt_dt) FROM item WHERE cur_id = p.cur_id AND stn_id = p.stn_id) AS done
    FROM permit p
)
WHERE dep_lic_no IS NOT NULL
GROUP BY dep_lic_no
