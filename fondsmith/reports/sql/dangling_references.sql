WITH pointers(source_table, record_key, field, target, searched) AS (
    SELECT 'packages', identifier, 'aurora_package', identifiers.aurora_package, 'transfer'
    FROM packages
    UNION SELECT 'packages', identifier, 'archivesspace_archival_object',
                 identifiers.archivesspace_archival_object, 'archival object' FROM packages
    UNION SELECT 'packages', identifier, 'archivesspace_digital_objects',
                 unnest(identifiers.archivesspace_digital_objects), 'digital object' FROM packages
    UNION SELECT 'transfers', url, 'accession', accession, 'accession' FROM transfers
    UNION SELECT 'transfers', url, 'archivesspace_identifier',
                 archivesspace_identifier, 'archival object' FROM transfers
    UNION SELECT 'accessions', url, 'archivesspace_identifier',
                 archivesspace_identifier, 'accession record' FROM accessions
    UNION SELECT 'accessions', url, 'archivesspace_group_identifier',
                 archivesspace_group_identifier, 'archival object' FROM accessions
    UNION SELECT 'archival_objects', uri, 'parent', parent.ref, 'archival object'
          FROM archival_objects
    UNION SELECT 'archival_objects', uri, 'linked_agents', unnest(linked_agents).ref, 'agent'
          FROM archival_objects
    UNION SELECT 'archival_objects', uri, 'instances', ref, 'digital object' FROM held_objects
), present(searched, target) AS (
    SELECT 'transfer', link FROM resolved_links JOIN transfers USING (url)
    UNION ALL SELECT 'accession', link FROM resolved_links JOIN accessions USING (url)
    UNION ALL SELECT 'archival object', uri FROM archival_objects
    UNION ALL SELECT 'digital object', uri FROM digital_objects
    UNION ALL SELECT 'accession record', uri FROM catalog_accessions
    UNION ALL SELECT 'agent', uri FROM catalog_agents
)
SELECT source_table, record_key, field, target
FROM pointers ANTI JOIN present USING (searched, target)
WHERE target <> ''
