WITH judged AS (
    SELECT id, tier, owner_name, table_name, column_name,
           CASE WHEN tier NOT IN ('legacy', 'hosted', 'derived') THEN 'bad tier'
                WHEN greatest(length(owner_name), length(table_name), length(column_name)) > 30
                THEN 'too long'
                WHEN id > min(id) OVER (PARTITION BY tier, owner_name, table_name, column_name)
                THEN 'duplicate' ELSE 'loaded' END AS outcome
    FROM entry
)
SELECT *, (SELECT count(DISTINCT to_id) FROM catalog_links JOIN judged fed ON fed.id = to_id
           WHERE from_id = j.id AND j.outcome = 'loaded' AND fed.outcome = 'loaded') AS links_out
FROM judged j
