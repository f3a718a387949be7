WITH f AS (
    SELECT 'messages_id_not_null' AS test_name, (SELECT count(*) FROM messages WHERE id IS NULL) AS failures
    UNION ALL
    SELECT 'messages_direction_accepted',
           (SELECT count(*) FROM messages WHERE direction IS NOT NULL AND direction NOT IN ('inbound', 'outbound'))
    UNION ALL
    SELECT 'messages_uuid_unique',
           (SELECT count(*) FROM (SELECT lower(uuid) FROM messages GROUP BY 1 HAVING count(DISTINCT id) > 1))
    UNION ALL
    SELECT 'statuses_status_not_null', (SELECT count(*) FROM statuses WHERE status IS NULL)
    UNION ALL
    SELECT 'statuses_message_exists',
           (SELECT count(*) FROM statuses s
            WHERE s.message_id IS NOT NULL AND s.status IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.id = s.message_id))
)
SELECT test_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN failures <= 100 THEN 'warn' ELSE 'error' END AS outcome
FROM f
