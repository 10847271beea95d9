SELECT rule_code, month::DATE AS month_start, count(*) AS active,
       count(*) FILTER (month = first_month) AS issued,
       count(*) FILTER (month = last_month) AS expiring
FROM (
    SELECT rule_code, date_trunc('month', timeline.dcsn_dt) AS first_month,
           date_trunc('month', timeline.expir_dt) AS last_month,
           unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS month
    FROM project
    WHERE year(timeline.dcsn_dt) >= 100 AND timeline.expir_dt >= timeline.dcsn_dt
)
GROUP BY ALL
