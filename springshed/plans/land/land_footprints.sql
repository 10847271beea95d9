SELECT sheet.tract AS tract, sheet.x AS sheet_x, sheet.y AS sheet_y, sum(area) AS area_m2
FROM sheet_trapezoid
WHERE sheet.by_tract AND n_projects > 0
GROUP BY ALL
HAVING area_m2 > 1e-8
