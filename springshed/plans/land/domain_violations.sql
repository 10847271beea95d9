SELECT objectid, field, value, b.domain_nm
FROM (
    UNPIVOT land ON project_type, project_size_units, site_type, schedule_status, protection_type,
                    funding_agency
    INTO NAME field VALUE value
)
JOIN (
    VALUES ('project_type', 'Project Type'), ('project_size_units', 'Units'),
           ('site_type', 'Project Site Type'), ('schedule_status', 'Project Schedule'),
           ('protection_type', 'Protection Type'), ('funding_agency', 'Party Type')
) b(field, domain_nm) USING (field)
ANTI JOIN code c ON c.domain_nm = b.domain_nm AND tp_dsc = value
