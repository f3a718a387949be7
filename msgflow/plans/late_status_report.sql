SELECT CAST(inserted_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day,
       count(*) AS late_events,
       count(DISTINCT message_id) AS distinct_messages,
       max(epoch_us(inserted_at) - epoch_us("timestamp")) / 1e6 AS max_delay_seconds
FROM statuses
WHERE epoch_us(inserted_at) - epoch_us("timestamp") > 86400000000
GROUP BY 1
