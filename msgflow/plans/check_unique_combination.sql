SELECT message_id, status, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", count(*) AS occurrences
FROM statuses
GROUP BY message_id, status, "timestamp"
HAVING count(*) > 1
