WITH l AS (SELECT message_id, count(*) AS num_rows FROM message_links GROUP BY message_id),
r AS (SELECT message_id, count(*) AS num_rows FROM statuses WHERE status = 'sent' GROUP BY message_id)
SELECT message_id, num_rows, 'left' AS side FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT message_id, num_rows, 'right' FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
