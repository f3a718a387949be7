-- uses: lifecycle
WITH mark AS (SELECT CAST(NULL AS TIMESTAMP) AS m),
-- include: audit_issues
-- include: audit_new_rows
SELECT audit_id, execution_at AT TIME ZONE 'UTC' AS execution_at, related_uuid, check_name, severity, issue_details
FROM audit_log WHERE audit_id NOT IN (SELECT audit_id FROM new_rows)
UNION ALL
SELECT audit_id, execution_at, related_uuid, check_name, severity, issue_details FROM new_rows
