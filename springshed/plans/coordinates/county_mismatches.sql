SELECT stn_id, cnty_id, located_cnty_id,
       CASE WHEN kind IS DISTINCT FROM 'county' THEN 'no county declared'
            WHEN located_cnty_id IS NULL THEN 'outside all counties'
            ELSE 'other county' END AS problem
FROM (
    SELECT stn_id, cnty_id, min(shape_id) AS located_cnty_id
    FROM station LEFT JOIN (FROM cover WHERE layer = 'county') USING (x, y)
    WHERE x IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(shape_id = cnty_id) IS NOT TRUE
)
LEFT JOIN area ON area_id = cnty_id
