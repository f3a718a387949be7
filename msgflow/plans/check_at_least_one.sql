SELECT masked_from_addr, count(*) AS "rows"
FROM messages
GROUP BY masked_from_addr
HAVING count(rendered_content) = 0
