WITH s AS (SELECT coalesce(max(inserted_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS latest_message_at FROM messages)
SELECT id AS status_id, message_id, status, "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       s.latest_message_at AT TIME ZONE 'UTC' AS latest_message_at
FROM statuses, s
WHERE "timestamp" > s.latest_message_at
