-- uses: lifecycle
WITH d AS (
    SELECT CAST(floor((epoch_us(read_at) - epoch_us(sent_at)) / 1e6 / 60.0) AS BIGINT) AS bin
    FROM lifecycle
    WHERE direction = 'outbound' AND failed_at IS NULL AND read_at IS NOT NULL AND sent_at IS NOT NULL
)
SELECT bin, CAST(bin * 60 AS DOUBLE) AS bin_start_seconds, count(*) AS messages
FROM d
GROUP BY bin
