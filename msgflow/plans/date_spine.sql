WITH b AS (
    SELECT CAST(min(external_timestamp) AT TIME ZONE 'UTC' AS DATE) AS lo,
           CAST(max(external_timestamp) AT TIME ZONE 'UTC' AS DATE) + 1 AS hi
    FROM messages
)
SELECT CAST(d AS DATE) AS date_day
FROM b, LATERAL generate_series(b.lo::TIMESTAMP, b.hi::TIMESTAMP - INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
