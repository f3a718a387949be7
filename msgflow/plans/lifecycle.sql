-- The lifecycle table: latest version of each message joined to its status times.
WITH ranked AS (
    SELECT m.*,
           row_number() OVER (
               PARTITION BY id
               ORDER BY inserted_at DESC NULLS FIRST, updated_at DESC NULLS FIRST, uuid ASC,
                        id ASC NULLS FIRST, message_type ASC NULLS FIRST, masked_addressees ASC NULLS FIRST, masked_author ASC NULLS FIRST, masked_from_addr ASC NULLS FIRST, direction ASC NULLS FIRST, source_type ASC NULLS FIRST, external_id ASC NULLS FIRST, external_timestamp ASC NULLS FIRST, is_deleted ASC NULLS FIRST, last_status ASC NULLS FIRST, last_status_timestamp ASC NULLS FIRST, content ASC NULLS FIRST, author_type ASC NULLS FIRST, rendered_content ASC NULLS FIRST
           ) AS version_rank
    FROM messages m
),
latest AS (SELECT * FROM ranked WHERE version_rank = 1),
status_times AS (
    SELECT message_id,
           max(CASE WHEN status = 'sent' THEN "timestamp" END) AS sent_at,
           max(CASE WHEN status = 'delivered' THEN "timestamp" END) AS delivered_at,
           max(CASE WHEN status = 'read' THEN "timestamp" END) AS read_at,
           max(CASE WHEN status = 'failed' THEN "timestamp" END) AS failed_at,
           max(CASE WHEN status = 'deleted' THEN 1 ELSE 0 END) AS deleted_flag
    FROM statuses
    WHERE status IS NOT NULL AND message_id IS NOT NULL
    GROUP BY message_id
)
SELECT lower(l.uuid) AS uuid,
       l.id AS original_id,
       l.content,
       l.rendered_content,
       l.message_type,
       l.direction,
       l.masked_addressees,
       l.masked_from_addr AS masked_sender,
       l.inserted_at AT TIME ZONE 'UTC' AS message_created_at,
       p.sent_at AT TIME ZONE 'UTC' AS sent_at,
       p.delivered_at AT TIME ZONE 'UTC' AS delivered_at,
       p.read_at AT TIME ZONE 'UTC' AS read_at,
       p.failed_at AT TIME ZONE 'UTC' AS failed_at,
       CAST(floor(epoch(p.read_at)) - floor(epoch(p.sent_at)) AS BIGINT) AS seconds_to_read,
       CAST(coalesce(p.deleted_flag, 0) AS INTEGER) AS has_delete_log
FROM latest l
LEFT JOIN status_times p ON p.message_id = l.id
