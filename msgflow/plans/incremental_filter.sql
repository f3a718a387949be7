SELECT * REPLACE (
    external_timestamp AT TIME ZONE 'UTC' AS external_timestamp,
    last_status_timestamp AT TIME ZONE 'UTC' AS last_status_timestamp,
    inserted_at AT TIME ZONE 'UTC' AS inserted_at,
    updated_at AT TIME ZONE 'UTC' AS updated_at
)
FROM messages
WHERE (SELECT max(execution_at) FROM audit_log) IS NULL
   OR inserted_at > (SELECT max(execution_at) FROM audit_log)
