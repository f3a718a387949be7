-- uses: lifecycle
SELECT masked_sender, content, count(*) AS messages, count(DISTINCT masked_addressees) AS recipients,
       count(read_at) AS read_messages, count(read_at)::DOUBLE / count(*) AS read_share,
       min(message_created_at) AS first_sent_at, max(message_created_at) AS last_sent_at
FROM lifecycle
WHERE direction = 'outbound' AND content IS NOT NULL
GROUP BY masked_sender, content
HAVING count(DISTINCT masked_addressees) >= 2
