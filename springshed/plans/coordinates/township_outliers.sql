SELECT stn_id, twnshp_id, rng_id, count(*) OVER township AS group_size,
       sqrt((x - median(x) OVER township) ^ 2 + (y - median(y) OVER township) ^ 2) AS distance_m
FROM station
WHERE x IS NOT NULL AND twnshp_id IS NOT NULL AND rng_id IS NOT NULL
WINDOW township AS (PARTITION BY twnshp_id, rng_id)
QUALIFY group_size >= 5 AND distance_m > 15000
