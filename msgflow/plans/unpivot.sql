SELECT contact_id, 'language' AS field_name, language AS value FROM contacts
UNION ALL SELECT contact_id, 'district', district FROM contacts
UNION ALL SELECT contact_id, 'facility_id', CAST(facility_id AS VARCHAR) FROM contacts
