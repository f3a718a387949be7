SELECT s.message_id AS id
FROM statuses s
WHERE s.message_id IS NOT NULL AND s.status IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.id = s.message_id)
