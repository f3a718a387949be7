SELECT window_id, valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to FROM consent_windows WHERE NOT (valid_to >= valid_from)
