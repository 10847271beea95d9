WITH RECURSIVE dense AS (
    SELECT floor(x / 1000)::BIGINT AS cell_x, floor(y / 1000)::BIGINT AS cell_y, count(*) AS n
    FROM station
    WHERE x IS NOT NULL
    GROUP BY cell_x, cell_y
    QUALIFY count(*) >= 2 * avg(count(*)) OVER ()
), connected AS (
    SELECT *, cell_x AS other_x, cell_y AS other_y, n AS other_n FROM dense
    UNION
    SELECT c.cell_x, c.cell_y, c.n, d.*
    FROM connected c JOIN dense d ON abs(d.cell_x - other_x) <= 1 AND abs(d.cell_y - other_y) <= 1
)
SELECT cell_x, cell_y, n AS stations, min(other_x) AS region_x,
       min([other_x, other_y])[2] AS region_y,
       count(*) AS region_cells, sum(other_n)::BIGINT AS region_stations
FROM connected
GROUP BY cell_x, cell_y, n
