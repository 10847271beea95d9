SELECT *, site_rows * greatest(party_entries, 1) * greatest(item_rows, 1) AS joined_rows,
       joined_rows / sum(joined_rows) OVER () AS share
FROM (
    SELECT cur_id, (SELECT count(*) FROM proj_sites WHERE cur_id = p.cur_id) AS site_rows,
           coalesce(len(parties), 0) AS party_entries,
           (SELECT count(*) FROM cmplnc_items WHERE cur_id = p.cur_id) AS item_rows
    FROM erp_project p
)
WHERE site_rows > 0
