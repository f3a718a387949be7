-- uses: lifecycle
WITH o AS (
    SELECT CAST(message_created_at AS DATE) AS day, sent_at, delivered_at, read_at, failed_at
    FROM lifecycle
    WHERE direction = 'outbound' AND message_created_at IS NOT NULL
),
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM (SELECT min(day) AS lo, max(day) AS hi FROM o) b,
         LATERAL generate_series(b.lo::TIMESTAMP, b.hi::TIMESTAMP, INTERVAL 1 DAY) g(d)
)
SELECT days.day,
       count(o.day) AS outbound,
       count(o.sent_at) AS sent,
       count(o.delivered_at) AS delivered,
       count(o.read_at) AS "read",
       count(o.failed_at) AS failed
FROM days LEFT JOIN o ON o.day = days.day
GROUP BY days.day
