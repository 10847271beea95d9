WITH RECURSIVE both_ways(cur_id, other_id) AS (
    SELECT cur_id, other_id FROM project_link UNION SELECT other_id, cur_id FROM project_link
), heard_of(cur_id, lower_id) AS (
    SELECT cur_id, cur_id FROM projects
    UNION
    SELECT other_id, lower_id FROM heard_of JOIN both_ways USING (cur_id) WHERE lower_id < other_id
)
SELECT cur_id, min(lower_id) AS family_id, count(*) OVER (PARTITION BY min(lower_id)) AS family_size
FROM heard_of
GROUP BY cur_id
