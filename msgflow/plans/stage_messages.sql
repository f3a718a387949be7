SELECT id AS message_id, uuid AS message_uuid, message_type, masked_addressees, masked_author,
       masked_from_addr AS masked_sender, direction, source_type, external_id,
       external_timestamp AT TIME ZONE 'UTC' AS external_timestamp, is_deleted, last_status,
       last_status_timestamp AT TIME ZONE 'UTC' AS last_status_timestamp, content, author_type, rendered_content,
       inserted_at AT TIME ZONE 'UTC' AS inserted_at, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM messages
