SELECT cnty_id,
       (row_number() OVER (PARTITION BY cnty_id ORDER BY distance DESC, cur_id))::INT AS position,
       cur_id, full_app_no AS permit_number, distance AS distance_m
FROM permit
WHERE move_status = 'Moved'
QUALIFY position <= 10
