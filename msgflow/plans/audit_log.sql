-- uses: lifecycle
WITH mark AS (SELECT CAST(NULL AS TIMESTAMP) AS m),
-- include: audit_issues
new_rows AS (
    SELECT md5(coalesce(related_uuid, '_dbt_utils_surrogate_key_null_') || '-' || check_name) AS audit_id,
           TIMESTAMP '2024-04-01 06:00:00' AS execution_at,
           related_uuid, check_name, severity, issue_details
    FROM issues i
)
SELECT * FROM new_rows
