WITH RECURSIVE reached(source_id, affected_id, affected_tier, hops)
USING KEY (source_id, affected_id) AS (
    SELECT id, id, tier, 0 FROM entry WHERE tier = 'legacy'
    UNION ALL
    SELECT DISTINCT r.source_id, id, tier, r.hops + 1
    FROM reached r
    JOIN catalog_links ON from_id = r.affected_id
    JOIN entry ON id = to_id
    ANTI JOIN recurring.reached seen ON seen.source_id = r.source_id AND seen.affected_id = id
)
SELECT * FROM reached WHERE hops > 0
