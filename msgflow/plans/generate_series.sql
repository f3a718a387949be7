SELECT CAST(g AS BIGINT) AS generated_number
FROM range(1, (SELECT count(DISTINCT number_id) FROM statuses) + 1) t(g)
