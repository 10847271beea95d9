WITH arrived AS (
    SELECT cur_id, shape_id AS area_id
    FROM permit JOIN cover USING (x, y)
    WHERE layer <> 'land' AND old_x IS NOT NULL
), departed AS (
    SELECT cur_id, shape_id AS area_id
    FROM permit p JOIN cover c ON c.x = old_x AND c.y = old_y
    WHERE layer <> 'land' AND p.x IS NOT NULL
)
SELECT cur_id, area_id, kind, area_nm, change
FROM (
    SELECT *, 'entered' AS change FROM (FROM arrived EXCEPT FROM departed)
    UNION ALL SELECT *, 'left' FROM (FROM departed EXCEPT FROM arrived)
)
JOIN area USING (area_id)
