-- uses: lifecycle
SELECT original_id, seconds_to_read,
       CAST(CASE WHEN seconds_to_read IS NULL THEN NULL
                 WHEN seconds_to_read < 0 THEN 0
                 WHEN seconds_to_read >= 86400 THEN 25
                 ELSE floor(seconds_to_read / 3600) + 1 END AS BIGINT) AS bucket
FROM lifecycle
