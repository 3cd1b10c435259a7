SELECT level, record_key,
       (row_number() OVER (PARTITION BY level, record_key ORDER BY place) - 1)::INT
           AS note_position,
       note_type, content, 'note_multipart' AS note_model, 'note_text' AS subnote_model,
       false AS publish
FROM (
    SELECT 'recordgrp' AS level, url AS record_key, unnest([1, 2, 3, 4]) AS place,
           unnest(['accessrestrict', 'userestrict', 'scopecontent', 'general_note']) AS note_type,
           unnest([access_restrictions, use_restrictions, description, appraisal_note]) AS content
    FROM accessions
    UNION ALL
    SELECT 'file', url, 1, 'scopecontent', metadata.internal_sender_description
    FROM distinct_transfers
)
WHERE content <> ''
