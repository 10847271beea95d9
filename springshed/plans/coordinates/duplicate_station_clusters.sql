WITH RECURSIVE neighbour AS (
    SELECT a.stn_id, b.stn_id AS other_id
    FROM station a JOIN station b ON b.x >= a.x - 11 AND b.x <= a.x + 11
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 10 AND a.stn_id <> b.stn_id
), connected AS (
    FROM neighbour
    UNION
    SELECT c.stn_id, n.other_id FROM connected c JOIN neighbour n ON n.stn_id = c.other_id
)
SELECT stn_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM connected
GROUP BY stn_id
