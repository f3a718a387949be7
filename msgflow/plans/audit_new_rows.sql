-- Common table expression: the issues that are not in the log yet, as log rows.
new_rows AS (
    SELECT md5(coalesce(related_uuid, '_dbt_utils_surrogate_key_null_') || '-' || check_name) AS audit_id,
           TIMESTAMP '2024-04-01 06:00:00' AS execution_at,
           related_uuid, check_name, severity, issue_details
    FROM issues i
    WHERE NOT EXISTS (
        SELECT 1 FROM audit_log a
        WHERE a.related_uuid IS NOT DISTINCT FROM i.related_uuid AND a.check_name IS NOT DISTINCT FROM i.check_name
    )
)
