WITH measured AS (
    SELECT stn_id, s.inv_id AS own_id, i.inv_id,
           min(sqrt((s.x - i.x) ^ 2 + (s.y - i.y) ^ 2)) AS metres
    FROM station s, inventory i
    WHERE s.x IS NOT NULL AND i.x IS NOT NULL AND i.inv_id IS NOT NULL
    GROUP BY ALL
), nearest AS (
    SELECT stn_id, own_id, min({metres: if(metres < 0.001, 0, metres), id: inv_id}, 3) AS three
    FROM measured GROUP BY ALL
)
SELECT stn_id, rank::INT AS rank, one.id AS inv_id, one.metres AS distance_m,
       one.id IS NOT DISTINCT FROM own_id AS linked
FROM (SELECT *, unnest(three) AS one, generate_subscripts(three, 1) AS rank FROM nearest)
