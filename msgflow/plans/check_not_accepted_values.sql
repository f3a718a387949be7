SELECT DISTINCT status AS value_field FROM statuses WHERE status IN ('enqueued', 'pending', 'deleted')
