SELECT county, move_status, count(*) AS permits,
       count(fitting_format) FILTER (format IS NULL) AS salvageable,
       avg(distance) FILTER (distance >= 0.001) AS mean_distance_m,
       max(distance) FILTER (distance >= 0.001) AS max_distance_m
FROM (SELECT * REPLACE (coalesce(county, 'Unknown') AS county) FROM permit)
GROUP BY CUBE (county, move_status)
HAVING count(*) > 0
