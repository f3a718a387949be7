SELECT id AS m_id, message_type AS m_message_type, masked_addressees AS m_masked_addressees,
       masked_author AS m_masked_author, author_type AS m_author_type, direction AS m_direction,
       external_id AS m_external_id, external_timestamp AT TIME ZONE 'UTC' AS m_external_timestamp,
       masked_from_addr AS m_masked_from_addr, is_deleted AS m_is_deleted, last_status AS m_last_status,
       last_status_timestamp AT TIME ZONE 'UTC' AS m_last_status_timestamp, source_type AS m_source_type, uuid AS m_uuid,
       inserted_at AT TIME ZONE 'UTC' AS m_inserted_at, updated_at AT TIME ZONE 'UTC' AS m_updated_at
FROM messages
