-- uses: lifecycle
SELECT CAST(date_trunc('week', message_created_at) AS DATE) AS week,
       count(DISTINCT masked_sender) + count(DISTINCT masked_addressees) AS total_users,
       count(DISTINCT CASE WHEN direction = 'inbound' THEN masked_sender END) AS active_users
FROM lifecycle
WHERE message_created_at IS NOT NULL
GROUP BY 1
