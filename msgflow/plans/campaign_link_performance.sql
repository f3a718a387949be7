-- uses: lifecycle
WITH l AS (
    SELECT message_id,
           CASE WHEN strpos(url, 'utm_campaign=') > 0
                THEN nullif(split_part(substr(url, strpos(url, 'utm_campaign=') + 13), '&', 1), '') END AS campaign
    FROM message_links
),
j AS (SELECT l.campaign, l.message_id, lc.read_at FROM l JOIN lifecycle lc ON lc.original_id = l.message_id)
SELECT campaign, count(*) AS links, count(DISTINCT message_id) AS messages,
       count(DISTINCT CASE WHEN read_at IS NOT NULL THEN message_id END) AS read_messages,
       count(DISTINCT CASE WHEN read_at IS NOT NULL THEN message_id END)::DOUBLE / count(DISTINCT message_id) AS read_share
FROM j
GROUP BY campaign
