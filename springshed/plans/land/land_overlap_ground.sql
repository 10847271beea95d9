SELECT sheet.x AS sheet_x, sheet.y AS sheet_y, at_least, sum(area) AS area_m2
FROM sheet_trapezoid, unnest([2, 3, 4]) AS tier(at_least)
WHERE NOT sheet.by_tract AND n_projects >= at_least
GROUP BY ALL
HAVING area_m2 >= 1e-3
