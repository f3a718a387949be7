-- uses: lifecycle
WITH sent AS (
    SELECT masked_addressees AS contact, message_created_at AS t, max(original_id) AS last_id, min(original_id) AS first_id
    FROM lifecycle
    WHERE direction = 'outbound' AND failed_at IS NULL AND masked_addressees IS NOT NULL AND message_created_at IS NOT NULL
    GROUP BY ALL
),
written AS (
    SELECT original_id, masked_sender AS contact, message_created_at AS written_at
    FROM lifecycle
    WHERE direction = 'inbound' AND masked_sender <> '' AND message_created_at IS NOT NULL
)
SELECT w.original_id, w.contact, w.written_at,
       p.last_id AS prompt_id,
       (epoch_us(w.written_at) - epoch_us(p.t)) / 1e6 AS seconds_since_prompt,
       a.first_id AS answer_id,
       (epoch_us(a.t) - epoch_us(w.written_at)) / 1e6 AS seconds_to_answer
FROM written w
ASOF LEFT JOIN sent p ON w.contact = p.contact AND w.written_at >= p.t
ASOF LEFT JOIN sent a ON w.contact = a.contact AND w.written_at < a.t
