-- Typed rows of the newest statuses snapshot; a line with any untypable value is left out.
WITH named AS (
    SELECT *, regexp_extract(file_name, '^whatsapp_statuses_([0-9]{8})(?:-[0-9]+)?\.tsv$', 1) AS day FROM export_lines
),
newest AS (SELECT max(day) AS d FROM named WHERE day <> ''),
cells AS (
    SELECT len(fields) AS width, [CASE WHEN x IN ('', 'NA', 'N/A', 'null', 'NULL', 'None', 'nan', '#N/A', 'n/a', '<NA>') THEN NULL ELSE x END FOR x IN fields] AS c
    FROM named, newest
    WHERE named.day = newest.d AND line_no > 0
),
kept AS (SELECT * FROM cells WHERE len(list_filter(c, lambda x: x IS NOT NULL)) > 0),
typed AS (
    SELECT width, c,
        CASE WHEN regexp_full_match(c[1], '[+-]?[0-9]+') THEN TRY_CAST(c[1] AS BIGINT) END AS "id",
        c[2] AS "status",
        CASE WHEN regexp_full_match(c[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00)?')
                THEN TRY_CAST(regexp_replace(c[3], '\+00$', '') AS TIMESTAMP)
            WHEN regexp_full_match(c[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
                THEN TRY_CAST(replace(regexp_replace(c[3], 'Z$', ''), 'T', ' ') AS TIMESTAMP)
            WHEN regexp_full_match(c[3], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                THEN try_strptime(c[3], '%m/%d/%Y %I:%M:%S %p') END AS "timestamp",
        CASE WHEN regexp_full_match(c[4], '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(c[4]) END AS "uuid",
        CASE WHEN regexp_full_match(c[5], '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(c[5]) END AS "message_uuid",
        CASE WHEN regexp_full_match(c[6], '[+-]?[0-9]+') THEN TRY_CAST(c[6] AS BIGINT) END AS "message_id",
        CASE WHEN regexp_full_match(c[7], '[+-]?[0-9]+') THEN TRY_CAST(c[7] AS BIGINT) END AS "number_id",
        CASE WHEN regexp_full_match(c[8], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00)?')
                THEN TRY_CAST(regexp_replace(c[8], '\+00$', '') AS TIMESTAMP)
            WHEN regexp_full_match(c[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
                THEN TRY_CAST(replace(regexp_replace(c[8], 'Z$', ''), 'T', ' ') AS TIMESTAMP)
            WHEN regexp_full_match(c[8], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                THEN try_strptime(c[8], '%m/%d/%Y %I:%M:%S %p') END AS "inserted_at",
        CASE WHEN regexp_full_match(c[9], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00)?')
                THEN TRY_CAST(regexp_replace(c[9], '\+00$', '') AS TIMESTAMP)
            WHEN regexp_full_match(c[9], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
                THEN TRY_CAST(replace(regexp_replace(c[9], 'Z$', ''), 'T', ' ') AS TIMESTAMP)
            WHEN regexp_full_match(c[9], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                THEN try_strptime(c[9], '%m/%d/%Y %I:%M:%S %p') END AS "updated_at"
    FROM kept
)
SELECT "id", "status", "timestamp", "uuid", "message_uuid", "message_id", "number_id", "inserted_at", "updated_at"
FROM typed
WHERE width = 9
  AND (c[1] IS NULL OR "id" IS NOT NULL)
  AND (c[3] IS NULL OR "timestamp" IS NOT NULL)
  AND (c[4] IS NULL OR "uuid" IS NOT NULL)
  AND (c[5] IS NULL OR "message_uuid" IS NOT NULL)
  AND (c[6] IS NULL OR "message_id" IS NOT NULL)
  AND (c[7] IS NULL OR "number_id" IS NOT NULL)
  AND (c[8] IS NULL OR "inserted_at" IS NOT NULL)
  AND (c[9] IS NULL OR "updated_at" IS NOT NULL)
