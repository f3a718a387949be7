-- uses: lifecycle
WITH counts AS (
    SELECT 'messages_id' AS test_name, 'messages' AS table_name, count(*) AS failures, 0 AS warn_above, 0 AS error_above
    FROM messages WHERE id IS NULL
    UNION ALL
    SELECT 'messages_direction', 'messages', count(*), 0, 1000 FROM messages WHERE direction IS NULL AND is_deleted = FALSE
    UNION ALL
    SELECT 'statuses_message', 'statuses', count(*), 10, 1000 FROM statuses WHERE message_id IS NULL AND status = 'sent'
    UNION ALL
    SELECT 'lifecycle_addressee', 'lifecycle', count(*), 0, 100 FROM lifecycle
    WHERE direction = 'outbound' AND coalesce(masked_addressees, '') = ''
    UNION ALL
    SELECT 'dim_messages_sent', 'dim_messages', count(*), 0, 10000 FROM lifecycle WHERE sent_at IS NULL AND read_at IS NOT NULL
),
broken AS (SELECT table_name FROM counts WHERE failures > error_above),
state AS (
    SELECT *,
           (table_name IN ('lifecycle', 'dim_messages') AND EXISTS (SELECT 1 FROM broken b WHERE b.table_name IN ('messages', 'statuses')))
           OR (table_name = 'dim_messages' AND 'lifecycle' IN (SELECT table_name FROM broken)) AS skipped
    FROM counts
)
SELECT test_name, table_name,
       CASE WHEN NOT skipped THEN failures END AS failures,
       CASE WHEN skipped THEN 'skipped' WHEN failures > error_above THEN 'error' WHEN failures > warn_above THEN 'warn' ELSE 'pass' END AS outcome,
       NOT skipped AND table_name NOT IN (SELECT table_name FROM broken) AS published
FROM state
