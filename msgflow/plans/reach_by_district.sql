-- uses: lifecycle
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY masked_addr ORDER BY registered_at DESC, contact_id DESC) AS n FROM contacts
),
homes AS (
    SELECT masked_addr AS address, nullif(lower(trim(district)), '') AS district, nullif(lower(trim("language")), '') AS "language",
           EXISTS (SELECT 1 FROM lifecycle l WHERE l.direction = 'inbound' AND l.masked_sender = masked_addr) AS writes,
           EXISTS (SELECT 1 FROM lifecycle l WHERE l.direction = 'outbound' AND l.masked_addressees = masked_addr
                   AND coalesce(l.delivered_at, l.read_at) IS NOT NULL) AS reached
    FROM ranked WHERE n = 1
),
levels AS (
    SELECT 'language' AS "level", address, district, "language", writes, reached FROM homes
    UNION ALL SELECT 'district', address, district, NULL, writes, reached FROM homes
    UNION ALL SELECT 'all', address, NULL, NULL, writes, reached FROM homes
),
people AS (
    SELECT "level", district, "language", count(*) AS enrolled, count(*) FILTER (reached) AS reached, count(*) FILTER (writes) AS writers
    FROM levels GROUP BY ALL
),
sent AS (
    SELECT "level", district, "language", count(*) AS messages,
           count(*) FILTER (failed_at IS NULL AND read_at IS NOT NULL) / nullif(count(*) FILTER (failed_at IS NULL), 0) AS read_share
    FROM levels JOIN lifecycle l ON l.direction = 'outbound' AND l.masked_addressees = address
    GROUP BY ALL
)
SELECT p."level", p.district, p."language", enrolled, coalesce(messages, 0) AS messages, reached, writers, read_share
FROM people p
LEFT JOIN sent s ON p."level" = s."level" AND p.district IS NOT DISTINCT FROM s.district AND p."language" IS NOT DISTINCT FROM s."language"
