SELECT l.id AS legacy_id, one.to_id AS hosted_id, two.to_id AS derived_id,
       CASE WHEN two.to_id IS NOT NULL THEN 'complete' WHEN one.to_id IS NOT NULL
            THEN 'stops at hosted' ELSE 'stops at legacy' END AS status,
       l.column_name AS legacy_column, d.column_name AS derived_column
FROM entry l
LEFT JOIN mapping one ON one.from_id = l.id
LEFT JOIN mapping two ON two.from_id = one.to_id
LEFT JOIN entry d ON d.id = two.to_id
WHERE l.tier = 'legacy'
