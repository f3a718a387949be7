-- uses: lifecycle
WITH known AS (
    SELECT message_id, min(inserted_at AT TIME ZONE 'UTC') AS known_at FROM statuses WHERE status = 'read' GROUP BY message_id
),
sent AS (
    SELECT CAST(date_trunc('week', message_created_at) AS DATE) AS week, message_created_at AS t, known_at
    FROM lifecycle LEFT JOIN known ON message_id = original_id
    WHERE direction = 'outbound' AND failed_at IS NULL AND message_created_at IS NOT NULL
),
days AS (
    SELECT week, CAST(unnest(generate_series(1, date_diff('day', week + 7, (SELECT CAST(max(inserted_at AT TIME ZONE 'UTC') AS DATE) FROM statuses)))) AS INTEGER) AS days_waited
    FROM (SELECT DISTINCT week FROM sent)
)
SELECT d.week, d.days_waited, count(*) AS messages, count(*) FILTER (s.known_at <= s.t + to_days(d.days_waited)) AS known_read,
       count(*) FILTER (s.known_at <= s.t + to_days(d.days_waited)) / count(*) AS read_share
FROM days d JOIN sent s ON s.week = d.week
GROUP BY d.week, d.days_waited
