-- uses: lifecycle
SELECT uuid AS related_uuid, 'Invalid Data' AS check_name, 'High' AS severity,
       CASE WHEN direction = 'outbound' THEN 'Outbound message with empty addressee'
            ELSE 'Inbound message with empty sender' END AS issue_details
FROM lifecycle
WHERE (direction = 'outbound' AND masked_addressees = '')
   OR (direction = 'inbound' AND masked_sender = '')
