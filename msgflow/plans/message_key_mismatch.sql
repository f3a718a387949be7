WITH latest AS (
    SELECT id, lower(uuid) AS expected_uuid
    FROM (SELECT *, row_number() OVER (
              PARTITION BY id ORDER BY inserted_at DESC NULLS FIRST, updated_at DESC NULLS FIRST, uuid ASC,
                        id ASC NULLS FIRST, message_type ASC NULLS FIRST, masked_addressees ASC NULLS FIRST, masked_author ASC NULLS FIRST, masked_from_addr ASC NULLS FIRST, direction ASC NULLS FIRST, source_type ASC NULLS FIRST, external_id ASC NULLS FIRST, external_timestamp ASC NULLS FIRST, is_deleted ASC NULLS FIRST, last_status ASC NULLS FIRST, last_status_timestamp ASC NULLS FIRST, content ASC NULLS FIRST, author_type ASC NULLS FIRST, rendered_content ASC NULLS FIRST) AS rn
          FROM messages)
    WHERE rn = 1
)
SELECT s.id AS status_id, s.message_id, s.message_uuid, l.expected_uuid, s.status
FROM statuses s JOIN latest l ON l.id = s.message_id
WHERE s.message_uuid IS NOT NULL AND lower(s.message_uuid) <> l.expected_uuid
