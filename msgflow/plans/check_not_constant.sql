SELECT number_id, min(status) AS status
FROM statuses
GROUP BY number_id
HAVING count(DISTINCT status) = 1
