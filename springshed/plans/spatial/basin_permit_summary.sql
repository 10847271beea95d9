SELECT shape_id AS area_id, rule_code,
       if(year(timeline.dcsn_dt) >= 100, year(timeline.dcsn_dt)::INT, NULL) AS issue_year,
       count(DISTINCT site_id) AS sites, count(DISTINCT cur_id) AS projects
FROM site JOIN erp_project USING (cur_id) JOIN cover USING (x, y)
WHERE layer = 'basin' AND under_review
GROUP BY ALL
