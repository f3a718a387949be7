-- uses: lifecycle
SELECT uuid AS related_uuid, 'Missing Data' AS check_name, 'High' AS severity,
       CASE WHEN direction = 'outbound' THEN 'Outbound message missing addressee'
            ELSE 'Inbound message missing sender' END AS issue_details
FROM lifecycle
WHERE (direction = 'outbound' AND (masked_addressees IS NULL OR masked_addressees = ''))
   OR (direction = 'inbound' AND (masked_sender IS NULL OR masked_sender = ''))
