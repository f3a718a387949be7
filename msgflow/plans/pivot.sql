SELECT number_id,
       sum(CASE WHEN status = 'sent' THEN 1 ELSE 0 END) AS sent,
       sum(CASE WHEN status = 'delivered' THEN 1 ELSE 0 END) AS delivered,
       sum(CASE WHEN status = 'read' THEN 1 ELSE 0 END) AS "read",
       sum(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS failed,
       sum(CASE WHEN status = 'deleted' THEN 1 ELSE 0 END) AS deleted,
       sum(CASE WHEN status = 'enqueued' THEN 1 ELSE 0 END) AS enqueued
FROM statuses
GROUP BY number_id
