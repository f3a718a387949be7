-- uses: lifecycle
WITH a AS (
    SELECT CASE WHEN direction = 'outbound' THEN masked_addressees
                WHEN direction = 'inbound' THEN masked_sender END AS address,
           direction, read_at, failed_at, message_created_at
    FROM lifecycle
)
SELECT address,
       count(*) FILTER (WHERE direction = 'outbound') AS outbound_messages,
       count(*) FILTER (WHERE direction = 'outbound' AND read_at IS NOT NULL) AS read_messages,
       count(*) FILTER (WHERE direction = 'outbound' AND failed_at IS NOT NULL) AS failed_messages,
       count(*) FILTER (WHERE direction = 'inbound') AS inbound_messages,
       max(message_created_at) FILTER (WHERE direction = 'inbound') AS last_inbound_at
FROM a
WHERE address IS NOT NULL
GROUP BY address
