-- Each package with its turn, and the number of the six stages that it passes.
WITH reached AS (
    SELECT p.*,
           row_number() OVER (ORDER BY created.instant NULLS LAST, p.identifier) AS turn,
           coalesce(p.origin = 'aurora', false) AS intake,
           t.url AS transfer_url, a.url AS accession_url, a.resource,
           t.metadata.title AS transfer_title,
           nullif(a.archivesspace_identifier, '') AS old_accession,
           nullif(a.archivesspace_group_identifier, '') AS old_group,
           nullif(t.archivesspace_identifier, '') AS old_component,
           a.sound AND a.rights_sound AS accession_possible,
           a.sound AND t.rights_sound AS group_possible,
           t.sound AND t.rights_sound AS component_possible
    FROM packages p
    LEFT JOIN readable_times created ON created.text = p.created_time
    LEFT JOIN resolved_links l
           ON l.link = if(p.origin = 'aurora', p.identifiers.aurora_package, NULL)
    LEFT JOIN checked_transfers t ON t.url = l.url
    LEFT JOIN checked_accessions a ON a.url = t.accession_url
)
SELECT r.*, o.uri AS object_uri, s.resource_uri AS aip_uri,
       coalesce(o.display_string, r.transfer_title) AS object_title,
       CASE
           WHEN intake AND accession_url IS NULL THEN 0
           WHEN intake AND old_accession IS NULL AND NOT accession_possible THEN 1
           WHEN intake AND old_group IS NULL AND NOT group_possible THEN 2
           WHEN intake AND old_component IS NULL AND NOT component_possible THEN 3
           WHEN origin IS NULL OR s.resource_uri IS NULL OR s.error_code IS NOT NULL THEN 4
           WHEN intake AND old_component IS NULL THEN 6
           WHEN o.display_string IS NULL THEN 4
           WHEN o.instances IS NULL OR o.rights_statements IS NULL THEN 5
           WHEN NOT intake AND len(o.rights_statements) = 0 AND identifier IN (
               SELECT record_key FROM unsound_rights WHERE source = 'package') THEN 5
           ELSE 6
       END AS stages_passed
FROM reached r
LEFT JOIN aips s ON s.uuid = r.identifiers.archivematica_uuid
LEFT JOIN archival_objects o
       ON o.uri = if(intake, old_component, r.identifiers.archivesspace_archival_object)
