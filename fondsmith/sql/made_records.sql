-- The records that a run over all packages makes, with their URIs.
WITH made AS (
    SELECT 'accession' AS kind, 'accessions' AS path, accession_url AS source, min(turn) AS turn
    FROM judged_packages
    WHERE intake AND old_accession IS NULL AND stages_passed > 1 GROUP BY accession_url
    UNION ALL
    SELECT 'group', 'archival_objects', accession_url, min(turn) FROM judged_packages
    WHERE intake AND old_group IS NULL AND stages_passed > 2 GROUP BY accession_url
    UNION ALL
    SELECT 'component', 'archival_objects', transfer_url, min(turn) FROM judged_packages
    WHERE intake AND old_component IS NULL AND stages_passed > 3 GROUP BY transfer_url
    UNION ALL
    SELECT 'digital_object', 'digital_objects', identifier, turn FROM judged_packages
    WHERE stages_passed > 4
)
SELECT kind, source, turn,
       row_number() OVER (PARTITION BY path ORDER BY turn, kind DESC) AS place,
       prefix || (last_number + place) AS uri
FROM made JOIN last_uri_numbers ON prefix = '/repositories/2/' || path || '/'
