SELECT old_format, format AS new_format,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(direction / 45)::INT + 1] AS sector,
       count(*) AS permits,
       count(*) / sum(count(*)) OVER (PARTITION BY old_format, format) AS share,
       median(distance) AS median_distance_m
FROM permit
WHERE move_status = 'Moved'
GROUP BY old_format, format, sector
