-- uses: lifecycle
WITH e AS (
    SELECT count(read_at) AS read_count, count(*) AS eligible_count
    FROM lifecycle
    WHERE direction = 'outbound' AND failed_at IS NULL
)
SELECT read_count,
       eligible_count,
       CASE WHEN eligible_count > 0 THEN read_count::DOUBLE / eligible_count END AS read_fraction,
       CASE WHEN eligible_count > 0
            THEN printf('%.2f%%', 100.0 * read_count::DOUBLE / eligible_count) END AS read_fraction_text
FROM e
