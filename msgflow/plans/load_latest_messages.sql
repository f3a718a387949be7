-- Typed rows of the newest messages snapshot; a line with any untypable value, or no uuid, is left out.
WITH named AS (
    SELECT *, regexp_extract(file_name, '^whatsapp_messages_([0-9]{8})(?:-[0-9]+)?\.tsv$', 1) AS day FROM export_lines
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
        c[2] AS "message_type",
        c[3] AS "masked_addressees",
        c[4] AS "masked_author",
        c[5] AS "content",
        c[6] AS "author_type",
        c[7] AS "direction",
        c[8] AS "external_id",
        CASE WHEN regexp_full_match(c[9], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00)?')
                THEN TRY_CAST(regexp_replace(c[9], '\+00$', '') AS TIMESTAMP)
            WHEN regexp_full_match(c[9], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
                THEN TRY_CAST(replace(regexp_replace(c[9], 'Z$', ''), 'T', ' ') AS TIMESTAMP)
            WHEN regexp_full_match(c[9], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                THEN try_strptime(c[9], '%m/%d/%Y %I:%M:%S %p') END AS "external_timestamp",
        c[10] AS "masked_from_addr",
        CASE WHEN lower(c[11]) IN ('true', 't') THEN TRUE WHEN lower(c[11]) IN ('false', 'f') THEN FALSE END AS "is_deleted",
        c[12] AS "last_status",
        CASE WHEN regexp_full_match(c[13], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00)?')
                THEN TRY_CAST(regexp_replace(c[13], '\+00$', '') AS TIMESTAMP)
            WHEN regexp_full_match(c[13], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
                THEN TRY_CAST(replace(regexp_replace(c[13], 'Z$', ''), 'T', ' ') AS TIMESTAMP)
            WHEN regexp_full_match(c[13], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                THEN try_strptime(c[13], '%m/%d/%Y %I:%M:%S %p') END AS "last_status_timestamp",
        c[14] AS "rendered_content",
        c[15] AS "source_type",
        CASE WHEN regexp_full_match(c[16], '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(c[16]) END AS "uuid",
        CASE WHEN regexp_full_match(c[17], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00)?')
                THEN TRY_CAST(regexp_replace(c[17], '\+00$', '') AS TIMESTAMP)
            WHEN regexp_full_match(c[17], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
                THEN TRY_CAST(replace(regexp_replace(c[17], 'Z$', ''), 'T', ' ') AS TIMESTAMP)
            WHEN regexp_full_match(c[17], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                THEN try_strptime(c[17], '%m/%d/%Y %I:%M:%S %p') END AS "inserted_at",
        CASE WHEN regexp_full_match(c[18], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00)?')
                THEN TRY_CAST(regexp_replace(c[18], '\+00$', '') AS TIMESTAMP)
            WHEN regexp_full_match(c[18], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
                THEN TRY_CAST(replace(regexp_replace(c[18], 'Z$', ''), 'T', ' ') AS TIMESTAMP)
            WHEN regexp_full_match(c[18], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                THEN try_strptime(c[18], '%m/%d/%Y %I:%M:%S %p') END AS "updated_at"
    FROM kept
)
SELECT "id", "message_type", "masked_addressees", "masked_author", "content", "author_type", "direction", "external_id", "external_timestamp", "masked_from_addr", "is_deleted", "last_status", "last_status_timestamp", "rendered_content", "source_type", "uuid", "inserted_at", "updated_at"
FROM typed
WHERE width = 18
  AND (c[1] IS NULL OR "id" IS NOT NULL)
  AND (c[9] IS NULL OR "external_timestamp" IS NOT NULL)
  AND (c[11] IS NULL OR "is_deleted" IS NOT NULL)
  AND (c[13] IS NULL OR "last_status_timestamp" IS NOT NULL)
  AND (c[16] IS NULL OR "uuid" IS NOT NULL)
  AND (c[17] IS NULL OR "inserted_at" IS NOT NULL)
  AND (c[18] IS NULL OR "updated_at" IS NOT NULL)
  AND c[16] IS NOT NULL
