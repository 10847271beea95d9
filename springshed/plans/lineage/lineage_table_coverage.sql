SELECT e.tier, e.owner_name, e.table_name, count(DISTINCT e.id) AS entries,
       count(DISTINCT e.id) FILTER (e.id IN (SELECT to_id FROM mapping)) AS with_source,
       count(DISTINCT from_id) AS with_target,
       count(DISTINCT e.id) FILTER (e.description IS NULL) AS undocumented,
       count(DISTINCT [t.owner_name, t.table_name]) FILTER (t.id IS NOT NULL) AS target_tables
FROM entry e LEFT JOIN mapping ON from_id = e.id LEFT JOIN entry t ON t.id = to_id
GROUP BY ALL
