SELECT 'message_links' AS _dbt_source_relation, link_id, message_id, url, created_at AT TIME ZONE 'UTC' AS created_at,
       CAST(NULL AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS message_type, CAST(NULL AS VARCHAR) AS masked_addressees,
       CAST(NULL AS VARCHAR) AS masked_author, CAST(NULL AS VARCHAR) AS content, CAST(NULL AS VARCHAR) AS author_type,
       CAST(NULL AS VARCHAR) AS direction, CAST(NULL AS VARCHAR) AS external_id,
       CAST(NULL AS TIMESTAMP) AS external_timestamp, CAST(NULL AS VARCHAR) AS masked_from_addr,
       CAST(NULL AS BOOLEAN) AS is_deleted, CAST(NULL AS VARCHAR) AS last_status,
       CAST(NULL AS TIMESTAMP) AS last_status_timestamp, CAST(NULL AS VARCHAR) AS rendered_content,
       CAST(NULL AS VARCHAR) AS source_type, CAST(NULL AS VARCHAR) AS uuid,
       CAST(NULL AS TIMESTAMP) AS inserted_at, CAST(NULL AS TIMESTAMP) AS updated_at
FROM message_links
UNION ALL
SELECT 'messages', NULL, NULL, NULL, NULL, id, message_type, masked_addressees, masked_author, content, author_type,
       direction, external_id, external_timestamp AT TIME ZONE 'UTC', masked_from_addr, is_deleted, last_status,
       last_status_timestamp AT TIME ZONE 'UTC', rendered_content, source_type, uuid, inserted_at AT TIME ZONE 'UTC',
       updated_at AT TIME ZONE 'UTC'
FROM messages
