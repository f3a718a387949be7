SELECT id, nullif(message_type, '') AS message_type, nullif(masked_addressees, '') AS masked_addressees,
       nullif(masked_author, '') AS masked_author, nullif(content, '') AS content,
       nullif(author_type, '') AS author_type, nullif(direction, '') AS direction,
       nullif(external_id, '') AS external_id, external_timestamp AT TIME ZONE 'UTC' AS external_timestamp,
       nullif(masked_from_addr, '') AS masked_from_addr, is_deleted, nullif(last_status, '') AS last_status,
       last_status_timestamp AT TIME ZONE 'UTC' AS last_status_timestamp, nullif(rendered_content, '') AS rendered_content,
       nullif(source_type, '') AS source_type, nullif(uuid, '') AS uuid, inserted_at AT TIME ZONE 'UTC' AS inserted_at,
       updated_at AT TIME ZONE 'UTC' AS updated_at
FROM messages
