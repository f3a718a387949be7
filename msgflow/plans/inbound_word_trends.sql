-- uses: lifecycle
WITH written AS (
    SELECT CAST(date_trunc('week', message_created_at) AS DATE) AS week,
           list_distinct(regexp_extract_all(lower(content), '[\p{L}\p{M}\p{Nd}]+')) AS words
    FROM lifecycle WHERE direction = 'inbound' AND content IS NOT NULL AND message_created_at IS NOT NULL
),
totals AS (SELECT week, count(*) AS total FROM written WHERE len(words) > 0 GROUP BY week),
counts AS (SELECT week, word, count(*) AS messages FROM (SELECT week, unnest(words) AS word FROM written) GROUP BY ALL)
SELECT c.week, c.word, c.messages, c.messages / t.total AS share,
       CASE WHEN p.total IS NOT NULL THEN coalesce(b.messages / p.total, 0.0) END AS previous_share
FROM counts c
JOIN totals t ON t.week = c.week
LEFT JOIN totals p ON p.week = c.week - 7
LEFT JOIN counts b ON b.week = c.week - 7 AND b.word = c.word
