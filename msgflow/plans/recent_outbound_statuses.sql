-- uses: lifecycle
WITH recent AS (
    SELECT *
    FROM lifecycle
    WHERE direction = 'outbound'
      AND message_created_at >= (SELECT max(message_created_at) FROM lifecycle) - INTERVAL 7 DAY
)
SELECT 'sent' AS status, count(sent_at) AS messages FROM recent
UNION ALL SELECT 'delivered', count(delivered_at) FROM recent
UNION ALL SELECT 'read', count(read_at) FROM recent
UNION ALL SELECT 'failed', count(failed_at) FROM recent
