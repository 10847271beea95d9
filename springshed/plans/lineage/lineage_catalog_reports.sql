WITH held AS (
    SELECT * FROM entry
    WHERE coalesce(greatest(length(owner_name), length(table_name), length(column_name)), 0) <= 30
    QUALIFY id = min(id) OVER (PARTITION BY tier, owner_name, table_name, column_name)
), hops(hop, feeding, fed) AS (
    VALUES ('legacy_hosted', 'legacy', 'hosted'), ('hosted_derived', 'hosted', 'derived')
), link AS (
    FROM mapping WHERE from_id IN (SELECT id FROM held) AND to_id IN (SELECT id FROM held)
), listed(hop, report, from_id, to_id, mapping_comments) AS (
    SELECT hop, 'mapping', link.* FROM link JOIN held ON id = from_id JOIN hops ON tier = feeding
    UNION ALL
    SELECT hop, 'no_target', id, NULL, NULL FROM held JOIN hops ON tier = feeding
    WHERE id NOT IN (SELECT from_id FROM link)
    UNION ALL
    SELECT hop, 'no_source', NULL, id, NULL FROM held JOIN hops ON tier = fed
    WHERE id NOT IN (SELECT to_id FROM link)
)
SELECT hop, report,
       a.owner_name AS from_owner, a.table_name AS from_table, a.column_name AS from_column,
       b.owner_name AS to_owner, b.table_name AS to_table, b.column_name AS to_column,
       a.description AS from_description, a.comments AS from_comments,
       b.description AS to_description, b.comments AS to_comments, mapping_comments
FROM listed LEFT JOIN held a ON a.id = from_id LEFT JOIN held b ON b.id = to_id
