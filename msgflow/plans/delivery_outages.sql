-- uses: lifecycle
WITH sent AS (
    SELECT masked_sender, original_id, message_created_at AS t, failed_at IS NOT NULL AS failed,
           delivered_at IS NOT NULL OR read_at IS NOT NULL AS arrived
    FROM lifecycle
    WHERE direction = 'outbound' AND message_created_at IS NOT NULL AND masked_sender <> ''
),
runs AS (
    SELECT *, sum(CAST(arrived AS INTEGER)) OVER w AS run, lead(t) OVER w AS next_t
    FROM sent WINDOW w AS (PARTITION BY masked_sender ORDER BY t, original_id)
)
SELECT masked_sender, arg_min(original_id, (t, original_id)) AS first_id, min(t) AS started_at, max(t) AS last_message_at,
       count(*) AS messages, count(*) FILTER (failed) AS failed, arg_max(struct_pack(n := next_t), (t, original_id)).n AS recovered_at
FROM runs WHERE NOT arrived GROUP BY masked_sender, run HAVING count(*) >= 3
