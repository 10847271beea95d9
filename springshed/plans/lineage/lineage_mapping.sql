SELECT from_id, to_id, a.tier AS from_tier,
       a.owner_name AS from_owner, a.table_name AS from_table, a.column_name AS from_column,
       b.owner_name AS to_owner, b.table_name AS to_table, b.column_name AS to_column,
       a.description AS from_description, a.comments AS from_comments,
       b.description AS to_description, b.comments AS to_comments, mapping_comments
FROM mapping JOIN entry a ON a.id = from_id JOIN entry b ON b.id = to_id
