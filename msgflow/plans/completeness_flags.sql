WITH known AS (SELECT DISTINCT lower(message_uuid) AS k FROM statuses WHERE message_uuid IS NOT NULL)
SELECT uuid AS message_uuid, id AS message_id,
       coalesce(direction = 'inbound' AND (content IS NULL OR trim(content, ' ') = ''), FALSE) AS missing_inbound_content,
       coalesce(direction = 'outbound' AND (rendered_content IS NULL OR trim(rendered_content, ' ') = ''), FALSE) AS missing_outbound_content,
       coalesce(masked_from_addr IS NULL OR trim(masked_from_addr, ' ') = '', FALSE) AS missing_sender,
       coalesce(masked_addressees IS NULL OR trim(masked_addressees, ' ') = '', FALSE) AS missing_addressee,
       external_timestamp IS NULL AS missing_external_timestamp,
       coalesce(external_timestamp > inserted_at + INTERVAL 1 HOUR, FALSE) AS future_external_timestamp,
       coalesce(last_status_timestamp < external_timestamp, FALSE) AS invalid_status_timestamp,
       coalesce(direction = 'outbound' AND lower(uuid) NOT IN (SELECT k FROM known), FALSE) AS missing_status_records
FROM messages
