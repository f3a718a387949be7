SELECT content AS value, count(*) AS row_count
FROM messages
GROUP BY content
ORDER BY row_count DESC, value ASC NULLS FIRST
LIMIT 20
