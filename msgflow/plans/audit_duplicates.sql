WITH r AS (
    SELECT uuid, inserted_at,
           lag(inserted_at) OVER (
               PARTITION BY masked_from_addr, content, direction
               ORDER BY inserted_at ASC NULLS LAST, id ASC, uuid ASC
           ) AS prev_at
    FROM messages
    WHERE content IS NOT NULL
)
SELECT uuid AS related_uuid,
       'Duplicate Record' AS check_name,
       'High' AS severity,
       'Identical message found within '
           || CAST(CAST(epoch_us(inserted_at) - epoch_us(prev_at) AS DECIMAL(20, 0)) / 1000000 AS DECIMAL(20, 6))
           || ' seconds' AS issue_details
FROM r
WHERE epoch_us(inserted_at) - epoch_us(prev_at) < 10000000
