WITH c AS (
    SELECT number_id,
           count(*) FILTER (WHERE status = 'sent') AS sent,
           count(*) FILTER (WHERE status = 'delivered') AS delivered,
           count(*) FILTER (WHERE status = 'read') AS rd
    FROM statuses GROUP BY number_id
)
SELECT number_id, sent + delivered + rd AS total_events,
       CASE WHEN delivered = 0 THEN NULL ELSE rd::DOUBLE / delivered END AS read_per_delivered
FROM c
