SELECT site_id, alloc_yr, count(*) AS row_count, sum(alloc_qty) AS total_gpd,
       max(alloc_qty) AS max_gpd
FROM allocation
WHERE site_id IS NOT NULL AND alloc_yr IS NOT NULL AND alloc_qty >= 0
GROUP BY ALL
