SELECT message_id,
       max(CASE WHEN status = 'sent' THEN "timestamp" END) AT TIME ZONE 'UTC' AS sent_at,
       max(CASE WHEN status = 'delivered' THEN "timestamp" END) AT TIME ZONE 'UTC' AS delivered_at,
       max(CASE WHEN status = 'read' THEN "timestamp" END) AT TIME ZONE 'UTC' AS read_at,
       max(CASE WHEN status = 'failed' THEN "timestamp" END) AT TIME ZONE 'UTC' AS failed_at,
       CAST(max(CASE WHEN status = 'deleted' THEN 1 ELSE 0 END) AS INTEGER) AS is_deleted_status
FROM statuses
WHERE status IS NOT NULL AND message_id IS NOT NULL
GROUP BY message_id
