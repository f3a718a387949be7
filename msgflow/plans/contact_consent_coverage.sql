-- uses: lifecycle
WITH m AS (
    SELECT original_id, masked_addressees, message_created_at
    FROM lifecycle
    WHERE direction = 'outbound' AND masked_addressees IS NOT NULL AND message_created_at IS NOT NULL
)
SELECT original_id, masked_addressees, message_created_at,
       EXISTS (SELECT 1 FROM contacts c WHERE c.masked_addr = m.masked_addressees) AS known_contact
FROM m
WHERE NOT EXISTS (
    SELECT 1 FROM contacts c JOIN consent_windows w ON w.contact_id = c.contact_id
    WHERE c.masked_addr = m.masked_addressees
      AND w.valid_from IS NOT NULL AND w.valid_from AT TIME ZONE 'UTC' <= m.message_created_at
      AND (w.valid_to IS NULL OR m.message_created_at < w.valid_to AT TIME ZONE 'UTC')
)
