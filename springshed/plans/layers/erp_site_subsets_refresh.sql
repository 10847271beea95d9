SELECT DISTINCT layer,
       site_row.* EXCLUDE (party_role, party_company_name, party_first_name, party_last_name)
FROM site_row
JOIN (VALUES ('40a_4'), ('62_330'), ('40a_44'), ('forestry')) subset(layer) ON CASE layer
    WHEN '40a_4' THEN rule_code = '40A-4'
    WHEN '62_330' THEN rule_code = '62-330'
    WHEN '40a_44' THEN rule_description IN ('44 ERP General', '44 ERP Individual')
    ELSE rule_description = 'Forestry Authorization' END
