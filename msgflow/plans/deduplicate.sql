SELECT id, status, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", uuid, message_uuid, message_id, number_id,
       inserted_at AT TIME ZONE 'UTC' AS inserted_at, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY message_id, status
        ORDER BY "timestamp" DESC NULLS LAST, id DESC NULLS LAST, inserted_at DESC NULLS LAST,
                 uuid ASC NULLS FIRST, message_uuid ASC NULLS FIRST, number_id ASC NULLS FIRST, updated_at ASC NULLS FIRST
    ) AS rn
    FROM statuses
)
WHERE rn = 1
