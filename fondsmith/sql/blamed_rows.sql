-- The rows at which packages stop, with how many stop there.
WITH blamed AS (
    SELECT p.identifier, turn, failed_stage, CASE
        WHEN failed_stage = 'read' AND l.url IS NULL THEN ['packages', p.identifier]
        WHEN failed_stage = 'read' AND onward.url IS NULL THEN ['transfers', l.url]
        WHEN failed_stage = 'read' THEN ['accessions', onward.url]
        WHEN failed_stage = 'accession' OR failed_stage = 'group' AND NOT a.sound
            THEN ['accessions', p.accession_url]
        WHEN stages_passed < 4 THEN ['transfers', transfer_url]
        WHEN origin IS NULL OR identifiers.archivematica_uuid IS NULL
            THEN ['packages', p.identifier]
        WHEN resource_uri IS NULL OR error_code IS NOT NULL
            THEN ['aips', identifiers.archivematica_uuid]
        WHEN intake THEN ['archival_objects', old_component]
        WHEN identifiers.archivesspace_archival_object IS NULL THEN ['packages', p.identifier]
        WHEN o.display_string IS NULL OR o.instances IS NULL OR o.rights_statements IS NULL
            THEN ['archival_objects', identifiers.archivesspace_archival_object]
        ELSE ['packages', p.identifier]
    END AS culprit
    FROM catalogued_packages p
    LEFT JOIN resolved_links l ON l.link = p.identifiers.aurora_package
    LEFT JOIN (SELECT url, accession FROM distinct_transfers) t ON t.url = transfer_url
    LEFT JOIN resolved_links onward ON onward.link = t.accession
    LEFT JOIN checked_accessions a ON a.url = p.accession_url
    LEFT JOIN aips ON uuid = identifiers.archivematica_uuid
    LEFT JOIN archival_objects o ON o.uri = object_uri
    WHERE NOT succeeded
)
SELECT culprit[1] AS faulty_table, culprit[2] AS faulty_key, failed_stage, count(*) AS packages,
       arg_min(identifier, turn) AS oldest_package
FROM blamed GROUP BY ALL
