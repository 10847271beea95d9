SELECT inv_id, field, value, length(value)::INT AS value_length, width
FROM (
    UNPIVOT inventory ON site_id, site_type, well_name, first_name, last_name, cps_permit, state_id
    INTO NAME field VALUE value
)
JOIN (
    VALUES ('site_id', 15), ('site_type', 1), ('well_name', 50), ('first_name', 30),
           ('last_name', 50), ('cps_permit', 10), ('state_id', 7)
) widths(field, width) USING (field)
WHERE length(value) > width
