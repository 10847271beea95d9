WITH interior AS (
    SELECT layer, shape_id, level::INTEGER AS level,
           floor(cell_x / 2 ^ level)::BIGINT AS block_x,
           floor(cell_y / 2 ^ level)::BIGINT AS block_y
    FROM grid_cover, range(12) AS levels(level)
    WHERE NOT on_outline
    GROUP BY ALL
    HAVING count(*) = 4 ^ min(levels.level)
)
SELECT layer, shape_id, 0 AS level, cell_x, cell_y, on_outline
FROM grid_cover
WHERE on_outline
UNION ALL
SELECT layer, shape_id, level, block_x * (1 << level), block_y * (1 << level), false
FROM interior own
ANTI JOIN interior parent
    ON parent.layer = own.layer AND parent.shape_id = own.shape_id AND parent.level = own.level + 1
   AND parent.block_x = own.block_x >> 1 AND parent.block_y = own.block_y >> 1
