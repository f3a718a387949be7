-- uses: lifecycle
SELECT uuid AS related_uuid, 'Logical Error' AS check_name, 'Critical' AS severity,
       'Message delivered '
           || CAST(CAST(epoch_us(sent_at) - epoch_us(delivered_at) AS DECIMAL(20, 0)) / 1000000 AS DECIMAL(20, 6))
           || 's before it was sent' AS issue_details
FROM lifecycle
WHERE delivered_at < sent_at
