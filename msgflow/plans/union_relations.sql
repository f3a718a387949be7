SELECT 'contacts' AS _dbt_source_relation, contact_id, masked_addr, language, district, lat, lon, registered_at AT TIME ZONE 'UTC' AS registered_at,
       facility_id, CAST(NULL AS VARCHAR) AS facility_name, CAST(NULL AS VARCHAR) AS kind
FROM contacts
UNION ALL
SELECT 'facilities', NULL, NULL, NULL, district, lat, lon, NULL, facility_id, facility_name, kind
FROM facilities
