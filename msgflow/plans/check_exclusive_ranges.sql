WITH o AS (
    SELECT window_id, contact_id, valid_from, valid_to,
           lead(valid_from) OVER w AS next_from,
           lead(1) OVER w IS NULL AS is_last
    FROM consent_windows
    WINDOW w AS (PARTITION BY contact_id ORDER BY valid_from ASC NULLS LAST, valid_to ASC NULLS LAST, window_id)
)
SELECT window_id, contact_id, valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to
FROM o
WHERE NOT coalesce(valid_from < valid_to, FALSE)
   OR (NOT is_last AND NOT coalesce(valid_to <= next_from, FALSE))
