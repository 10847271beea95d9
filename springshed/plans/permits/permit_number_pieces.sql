SELECT p.*,
       CASE WHEN full_app_no IS NULL THEN 'missing'
            WHEN greatest(length(r.permit_type), length(r.county_fips),
                          length(r.official_permit_number), length(r.sequence_number)) > 8
            THEN 'too long'
            WHEN p.permit_type || p.county_fips || p.official_permit_number || p.sequence_number
                 IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status,
       nullif(count(full_app_no) OVER (PARTITION BY full_app_no), 0) AS shared_by
FROM project JOIN piece p USING (cur_id) JOIN raw_piece r USING (cur_id)
