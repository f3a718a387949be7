WITH s AS (
    SELECT link_id, url,
           replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS h,
           replace(replace(url, 'http://', ''), 'https://', '') AS p
    FROM message_links
)
SELECT link_id, url,
       split_part(split_part(h, '/', 1), '?', 1) AS host,
       split_part(CASE WHEN strpos(p, '/') > 0 THEN substr(p, strpos(p, '/') + 1)
                       WHEN strpos(p, '?') > 0 THEN '' ELSE p END, '?', 1) AS path,
       CASE WHEN strpos(url, 'utm_source=') > 0
            THEN nullif(split_part(substr(url, strpos(url, 'utm_source=') + 11), '&', 1), '') END AS utm_source,
       CASE WHEN strpos(url, 'utm_medium=') > 0
            THEN nullif(split_part(substr(url, strpos(url, 'utm_medium=') + 11), '&', 1), '') END AS utm_medium,
       CASE WHEN strpos(url, 'utm_campaign=') > 0
            THEN nullif(split_part(substr(url, strpos(url, 'utm_campaign=') + 13), '&', 1), '') END AS utm_campaign
FROM s
