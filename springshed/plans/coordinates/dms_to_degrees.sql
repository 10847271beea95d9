SELECT inv_id, axis, raw_value,
       if(abs(raw_value) > 2000000, NULL, sign(raw_value) * (d + m / 60 + s / 3600)) AS degrees,
       CASE WHEN abs(raw_value) > 2000000 THEN 'out of range'
            WHEN greatest(m, s) >= 60 THEN 'overflow' ELSE 'ok' END AS status
FROM (
    SELECT *, floor(abs(raw_value) / 10000) AS d, floor(abs(raw_value) / 100) % 100 AS m,
           round(abs(raw_value) % 100, 6) AS s
    FROM (UNPIVOT well_inv ON longitude, latitude INTO NAME axis VALUE raw_value)
    WHERE NOT isnan(raw_value)
)
