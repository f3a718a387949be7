WITH known AS (SELECT DISTINCT lower(message_uuid) AS k FROM statuses WHERE message_uuid IS NOT NULL),
f AS (
    SELECT m.*, list_filter([
        CASE WHEN direction = 'inbound' AND (content IS NULL OR trim(content, ' ') = '') THEN 'MISSING_INBOUND_CONTENT' END,
        CASE WHEN direction = 'outbound' AND (rendered_content IS NULL OR trim(rendered_content, ' ') = '') THEN 'MISSING_OUTBOUND_CONTENT' END,
        CASE WHEN masked_from_addr IS NULL OR trim(masked_from_addr, ' ') = '' THEN 'MISSING_SENDER' END,
        CASE WHEN masked_addressees IS NULL OR trim(masked_addressees, ' ') = '' THEN 'MISSING_ADDRESSEE' END,
        CASE WHEN external_timestamp IS NULL THEN 'MISSING_EXTERNAL_TIMESTAMP' END,
        CASE WHEN external_timestamp > inserted_at + INTERVAL 1 HOUR THEN 'FUTURE_EXTERNAL_TIMESTAMP' END,
        CASE WHEN last_status_timestamp < external_timestamp THEN 'INVALID_STATUS_TIMESTAMP' END,
        CASE WHEN direction = 'outbound' AND lower(uuid) NOT IN (SELECT k FROM known) THEN 'MISSING_STATUS_RECORDS' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM messages m
)
SELECT uuid AS message_uuid, id AS message_id, direction, message_type, inserted_at AT TIME ZONE 'UTC' AS inserted_at,
       external_timestamp AT TIME ZONE 'UTC' AS external_timestamp, last_status,
       last_status_timestamp AT TIME ZONE 'UTC' AS last_status_timestamp, issues, CAST(len(issues) AS INTEGER) AS issue_count,
       CASE WHEN len(issues) >= 3 THEN 'CRITICAL' WHEN len(issues) = 2 THEN 'WARNING' ELSE 'MINOR' END AS severity,
       array_to_string(issues, ', ') AS issue_description,
       TIMESTAMP '2024-04-01 06:00:00' AS validation_timestamp
FROM f
WHERE len(issues) > 0
ORDER BY issue_count DESC, inserted_at DESC NULLS FIRST
