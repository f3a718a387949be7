WITH o AS (SELECT id, lag(id) OVER (ORDER BY id) AS previous_id FROM messages)
SELECT id, previous_id FROM o WHERE previous_id IS NOT NULL AND id <> previous_id + 1
