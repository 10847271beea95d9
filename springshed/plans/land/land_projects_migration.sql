SELECT objectid AS source_objectid, region, wma, tract, project_type AS type, name,
       estimated_proj_size AS size_estimate, project_size_units AS units, site_type, project_status,
       schedule_start, schedule_end, schedule_status, priority, estimated_months, deadline,
       project_start_date AS project_start, project_end_date AS project_end,
       protection_needed AS needs_protection, protection_type, is_permit_required, is_permitted,
       permit_notes, estimated_cost, actual_cost, funding_source, funding_agency, contractor,
       construction_details, contract_number, upland_wetland, project_location, last_review_date,
       has_notification, comments,
       coalesce(list_sum([len(r) FOR r IN shape]), 0)::BIGINT AS vertices
FROM land
