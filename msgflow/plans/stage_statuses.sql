SELECT id AS status_id,
       uuid AS status_uuid,
       lower(message_uuid) AS message_uuid,
       message_id,
       number_id,
       status,
       updated_at AT TIME ZONE 'UTC' AS updated_at,
       "timestamp" AT TIME ZONE 'UTC' AS status_timestamp,
       inserted_at AT TIME ZONE 'UTC' AS status_inserted_at,
       row_number() OVER (
           PARTITION BY lower(message_uuid) ORDER BY "timestamp" ASC NULLS LAST, id ASC, uuid ASC NULLS FIRST, message_id ASC NULLS FIRST,
                    number_id ASC NULLS FIRST, status ASC NULLS FIRST, updated_at ASC NULLS FIRST, inserted_at ASC NULLS FIRST
       ) AS status_sequence
FROM statuses
WHERE status IS NOT NULL
