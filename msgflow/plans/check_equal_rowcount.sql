-- uses: lifecycle
WITH a AS (
    SELECT CAST(message_created_at AS DATE) AS day, count(*) AS count_a
    FROM lifecycle WHERE direction = 'outbound' AND message_created_at IS NOT NULL GROUP BY 1
),
b AS (
    SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS count_b
    FROM statuses WHERE status = 'sent' AND "timestamp" IS NOT NULL GROUP BY 1
),
j AS (
    SELECT coalesce(a.day, b.day) AS day, a.count_a, b.count_b, abs(a.count_a - b.count_b) AS diff_count
    FROM a FULL OUTER JOIN b ON a.day = b.day
)
SELECT day, count_a, count_b, diff_count, (SELECT CAST(coalesce(sum(diff_count), 0) AS BIGINT) FROM j) AS failures
FROM j
