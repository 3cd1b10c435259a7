-- The source records with any fault in their rights.
SELECT source, record_key FROM source_statements
WHERE s.rights_basis IS NULL OR s.rights_granted IS NULL
UNION
SELECT source, record_key FROM source_acts WHERE a.act IS NULL OR a.grant_restriction IS NULL
UNION
SELECT source, record_key
FROM (
    SELECT source, record_key, unnest([
        s.determination_date, s.start_date, if(lower(s.end_date) = 'open', NULL, s.end_date)
    ]) AS text
    FROM source_statements
    UNION ALL
    SELECT source, record_key, unnest([a.start_date, nullif(a.end_date, 'open')]) FROM source_acts
) ANTI JOIN readable_dates USING (text)
WHERE text IS NOT NULL
