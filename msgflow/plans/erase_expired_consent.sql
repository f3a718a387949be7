WITH due AS (
    SELECT masked_addr AS address FROM contacts JOIN consent_windows USING (contact_id) GROUP BY masked_addr
    HAVING count(*) FILTER (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-04-01 00:00:00+00') = 0
),
people AS (SELECT contact_id FROM contacts WHERE masked_addr IN (FROM due)),
gone AS (
    SELECT id, uuid FROM messages WHERE id IN (
        SELECT id FROM messages
        WHERE masked_from_addr IN (FROM due) OR masked_addressees IN (FROM due) OR masked_author IN (FROM due)
    )
),
ids AS (SELECT DISTINCT id FROM gone),
uuids AS (SELECT DISTINCT lower(uuid) FROM gone),
erased AS (
    SELECT 'contacts' AS table_name, contact_id::VARCHAR AS row_id FROM contacts WHERE contact_id IN (FROM people)
    UNION ALL SELECT 'consent_windows', window_id::VARCHAR FROM consent_windows WHERE contact_id IN (FROM people)
    UNION ALL SELECT 'messages', id::VARCHAR FROM gone
    UNION ALL SELECT 'message_links', link_id::VARCHAR FROM message_links WHERE message_id IN (FROM ids)
    UNION ALL SELECT 'statuses', id::VARCHAR FROM statuses WHERE message_id IN (FROM ids) OR lower(message_uuid) IN (FROM uuids)
    UNION ALL SELECT 'audit_log', audit_id FROM audit_log WHERE lower(related_uuid) IN (FROM uuids)
)
SELECT table_name, row_id, count(*) AS erased_rows FROM erased GROUP BY ALL
