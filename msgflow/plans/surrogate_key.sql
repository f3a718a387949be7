SELECT id AS status_id, message_id, status,
       md5(coalesce(CAST(message_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(status, '_dbt_utils_surrogate_key_null_')) AS status_key
FROM statuses
