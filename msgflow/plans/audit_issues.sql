-- Common table expressions: the issues of all five checks since the time in ``mark``.
dup AS (
    SELECT uuid, inserted_at,
           lag(inserted_at) OVER (
               PARTITION BY masked_from_addr, content, direction
               ORDER BY inserted_at ASC NULLS LAST, id ASC, uuid ASC
           ) AS prev_at
    FROM messages, mark
    WHERE content IS NOT NULL AND (mark.m IS NULL OR inserted_at AT TIME ZONE 'UTC' > mark.m)
),
lc AS (SELECT lifecycle.*, (mark.m IS NULL OR message_created_at > mark.m) AS newer FROM lifecycle, mark),
issues AS (
    SELECT uuid AS related_uuid, 'Duplicate Record' AS check_name, 'High' AS severity,
           'Identical message found within '
               || CAST(CAST(epoch_us(inserted_at) - epoch_us(prev_at) AS DECIMAL(20, 0)) / 1000000 AS DECIMAL(20, 6))
               || ' seconds' AS issue_details
    FROM dup WHERE epoch_us(inserted_at) - epoch_us(prev_at) < 10000000
    UNION ALL
    SELECT uuid, 'Logical Error', 'Critical',
           'Message read '
               || CAST(CAST(epoch_us(sent_at) - epoch_us(read_at) AS DECIMAL(20, 0)) / 1000000 AS DECIMAL(20, 6))
               || 's before it was sent'
    FROM lc WHERE read_at < sent_at AND newer
    UNION ALL
    SELECT uuid, 'Logical Error', 'Critical',
           'Message delivered '
               || CAST(CAST(epoch_us(sent_at) - epoch_us(delivered_at) AS DECIMAL(20, 0)) / 1000000 AS DECIMAL(20, 6))
               || 's before it was sent'
    FROM lc WHERE delivered_at < sent_at AND newer
    UNION ALL
    SELECT uuid, 'Missing Data', 'High', 'Outbound message missing addressee'
    FROM lc WHERE direction = 'outbound' AND (masked_addressees IS NULL OR masked_addressees = '')
    UNION ALL
    SELECT uuid, 'Missing Data', 'High', 'Inbound message missing sender'
    FROM lc WHERE direction = 'inbound' AND (masked_sender IS NULL OR masked_sender = '') AND newer
    UNION ALL
    SELECT uuid, 'Invalid Data', 'High', 'Outbound message with empty addressee'
    FROM lc WHERE direction = 'outbound' AND masked_addressees = ''
    UNION ALL
    SELECT uuid, 'Invalid Data', 'High', 'Inbound message with empty sender'
    FROM lc WHERE direction = 'inbound' AND masked_sender = '' AND newer
),
