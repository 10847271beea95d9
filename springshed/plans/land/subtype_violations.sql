WITH allowed AS (
    SELECT DISTINCT tp_dsc AS tract,
           list_position(['Tract - West', 'Tract - Central', 'Tract - East'], domain_nm) AS region
    FROM code
)
SELECT objectid, region, tract,
       if(region IN (1, 2, 3), 'tract not in region', 'unknown region') AS violation,
       (SELECT if(count(region) = 1, min(region), NULL) FROM allowed WHERE tract = land.tract)
           AS suggested_region
FROM land ANTI JOIN allowed USING (region, tract)
WHERE tract IS NOT NULL OR violation = 'unknown region'
