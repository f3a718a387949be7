SELECT row_number() OVER (
           ORDER BY external_timestamp ASC NULLS LAST, id ASC NULLS LAST, inserted_at ASC NULLS LAST, updated_at ASC NULLS LAST,
               message_type ASC NULLS FIRST, masked_addressees ASC NULLS FIRST, masked_author ASC NULLS FIRST, content ASC NULLS FIRST, author_type ASC NULLS FIRST, direction ASC NULLS FIRST, external_id ASC NULLS FIRST, masked_from_addr ASC NULLS FIRST, is_deleted ASC NULLS FIRST, last_status ASC NULLS FIRST, last_status_timestamp ASC NULLS FIRST, rendered_content ASC NULLS FIRST, source_type ASC NULLS FIRST, uuid ASC NULLS FIRST
       ) AS message_id,
       uuid AS message_uuid, external_timestamp AT TIME ZONE 'UTC' AS message_timestamp, masked_author AS sender,
       coalesce(rendered_content, content) AS message, direction, message_type, is_deleted
FROM messages
