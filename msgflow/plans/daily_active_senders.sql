-- uses: lifecycle
SELECT CAST(message_created_at AS DATE) AS day,
       count(DISTINCT masked_sender) AS active_senders,
       count(*) AS inbound_messages,
       min(message_created_at) AS first_inbound_at
FROM lifecycle
WHERE direction = 'inbound' AND message_created_at IS NOT NULL
GROUP BY 1
