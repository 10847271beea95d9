SELECT cnty_id,
       CASE WHEN x IS NOT NULL THEN 'located' WHEN long_no IS NULL OR lat_no IS NULL THEN 'missing'
            WHEN format IS NULL AND fit_x IS NOT NULL THEN 'salvageable'
            WHEN format IN ('DD', 'DMS', 'UTM') THEN 'out of bounds'
            ELSE 'bad format' END AS outcome,
       count(*) AS stations
FROM station
GROUP BY ALL
