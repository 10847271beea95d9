SELECT shape_id AS area_id,
       site_row.* EXCLUDE (x, y, review_date, item_number, item_type, item_stage),
       x AS longitude, y AS latitude
FROM site_row JOIN cover USING (x, y)
WHERE layer = 'basin'
  AND rule_description NOT IN ('ERP Permit Determination/Exemption', 'Forestry Authorization')
