SELECT number_id, max("timestamp") AT TIME ZONE 'UTC' AS most_recent
FROM statuses
GROUP BY number_id
HAVING max("timestamp") < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 1 DAY
