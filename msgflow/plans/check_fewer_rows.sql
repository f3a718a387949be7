WITH c AS (SELECT (SELECT count(*) FROM message_links) AS count_links, (SELECT count(*) FROM messages) AS count_messages)
SELECT count_links, count_messages,
       CASE WHEN count_links > count_messages THEN count_links - count_messages
            WHEN count_links = count_messages THEN 1 ELSE 0 END AS row_count_delta,
       CASE WHEN count_links > count_messages THEN count_links - count_messages
            WHEN count_links = count_messages THEN 1 ELSE 0 END AS failures
FROM c
