WITH r AS (
    SELECT masked_from_addr, direction, content, inserted_at,
           lag(inserted_at) OVER (
               PARTITION BY masked_from_addr, content, direction
               ORDER BY inserted_at ASC NULLS LAST, id ASC, uuid ASC
           ) AS prev_at
    FROM messages
    WHERE content IS NOT NULL
)
SELECT masked_from_addr, direction, count(*) AS flags, count(DISTINCT content) AS distinct_contents
FROM r
WHERE epoch_us(inserted_at) - epoch_us(prev_at) < 10000000
GROUP BY masked_from_addr, direction
ORDER BY flags DESC, masked_from_addr ASC NULLS FIRST, direction ASC NULLS FIRST
LIMIT 10
