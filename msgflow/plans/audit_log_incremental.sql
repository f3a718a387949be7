-- uses: lifecycle
WITH mark AS (SELECT (SELECT max(execution_at) AT TIME ZONE 'UTC' FROM audit_log) AS m),
-- include: audit_issues
-- include: audit_new_rows
SELECT * FROM new_rows
