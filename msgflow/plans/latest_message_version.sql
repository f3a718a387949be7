WITH ranked AS (
    SELECT m.*,
           row_number() OVER (
               PARTITION BY id
               ORDER BY inserted_at DESC NULLS FIRST, updated_at DESC NULLS FIRST, uuid ASC,
                        id ASC NULLS FIRST, message_type ASC NULLS FIRST, masked_addressees ASC NULLS FIRST, masked_author ASC NULLS FIRST, masked_from_addr ASC NULLS FIRST, direction ASC NULLS FIRST, source_type ASC NULLS FIRST, external_id ASC NULLS FIRST, external_timestamp ASC NULLS FIRST, is_deleted ASC NULLS FIRST, last_status ASC NULLS FIRST, last_status_timestamp ASC NULLS FIRST, content ASC NULLS FIRST, author_type ASC NULLS FIRST, rendered_content ASC NULLS FIRST
           ) AS version_rank
    FROM messages m
)
SELECT id AS message_id, uuid AS message_uuid, message_type, masked_addressees, masked_author,
       masked_from_addr AS masked_sender, direction, source_type, external_id, external_timestamp AT TIME ZONE 'UTC' AS external_timestamp,
       is_deleted, last_status, last_status_timestamp AT TIME ZONE 'UTC' AS last_status_timestamp, content, author_type,
       rendered_content, inserted_at AT TIME ZONE 'UTC' AS inserted_at, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM ranked
WHERE version_rank = 1
