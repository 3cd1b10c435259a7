-- The faulty fields of accessions and transfers, apart from their rights.
WITH required AS (
    SELECT 'accession' AS source, url AS record_key, unnest(map_entries(MAP {
        'title': title, 'organization': organization, 'language': language, 'resource': resource,
        'accession_date': accession_date, 'start_date': start_date, 'end_date': end_date,
        'description': description, 'access_restrictions': access_restrictions,
        'use_restrictions': use_restrictions, 'acquisition_type': acquisition_type,
        'extent_size': extent_size::VARCHAR, 'extent_files': extent_files::VARCHAR,
        'creators': len(creators)::VARCHAR
    }), recursive := true)
    FROM accessions
    UNION ALL
    SELECT 'transfer', url, unnest(map_entries(MAP {
        'title': metadata.title, 'source_organization': metadata.source_organization,
        'internal_sender_description': metadata.internal_sender_description,
        'date_start': metadata.date_start, 'date_end': metadata.date_end,
        'payload_oxum': metadata.payload_oxum, 'language': len(metadata.language)::VARCHAR,
        'record_creators': len(metadata.record_creators)::VARCHAR
    }), recursive := true)
    FROM distinct_transfers
)
SELECT * FROM (
    SELECT source, record_key, key AS field, CASE
        WHEN value IS NULL THEN 'missing'
        WHEN key IN ('start_date', 'end_date')
             AND value NOT IN (SELECT text FROM readable_times) THEN 'unreadable'
        WHEN key IN ('date_start', 'date_end')
             AND value NOT IN (SELECT text FROM readable_dates) THEN 'unreadable'
        WHEN source = 'transfer' AND key = 'language' AND value = '0' THEN 'empty'
        WHEN key = 'payload_oxum' AND len(string_split(value, '.')) <> 2 THEN 'malformed'
        WHEN key IN ('creators', 'record_creators') AND has_invalid THEN 'invalid'
    END AS problem
    FROM required
    LEFT JOIN (
        SELECT DISTINCT source, record_key, true AS has_invalid
        FROM source_mentions WHERE is_creator AND NOT valid
    ) USING (source, record_key)
)
WHERE problem IS NOT NULL
