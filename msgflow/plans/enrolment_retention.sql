-- uses: lifecycle
WITH enrolled AS (
    SELECT masked_addr AS address, CAST(date_trunc('month', min(registered_at AT TIME ZONE 'UTC')) AS DATE) AS joined FROM contacts GROUP BY ALL
),
active AS (
    SELECT DISTINCT address, joined, CAST(date_trunc('month', message_created_at) AS DATE) AS m
    FROM enrolled JOIN lifecycle ON direction = 'inbound' AND masked_sender = address AND message_created_at IS NOT NULL
),
cohorts AS (SELECT joined, count(*) AS enrolled FROM enrolled GROUP BY ALL),
spine AS (
    SELECT joined, enrolled, CAST(unnest(generate_series(joined, (SELECT max(m) FROM active), INTERVAL 1 MONTH)) AS DATE) AS m FROM cohorts
)
SELECT s.joined AS enrolment_month, CAST(date_diff('month', s.joined, s.m) AS INTEGER) AS month_number, s.enrolled,
       count(a.address) AS active, count(a.address) / s.enrolled AS active_share
FROM spine s LEFT JOIN active a ON a.joined = s.joined AND a.m = s.m
GROUP BY s.joined, s.m, s.enrolled
