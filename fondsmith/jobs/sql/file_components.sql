SELECT transfer_url, p.identifiers.archivematica_uuid AS storage_id,
       p.identifiers.aurora_package AS intake_id, metadata.title AS title, 'file' AS level,
       resource, old_group AS existing_parent,
       if(len(metadata.language) > 1, 'mul', metadata.language[1]) AS language,
       coalesce(array_to_string(metadata.language, '|'), '') AS lang_materials,
       split_part(metadata.payload_oxum, '.', 1) AS extent_bytes,
       split_part(metadata.payload_oxum, '.', 2) AS extent_files,
       if(metadata.date_end > metadata.date_start, 'inclusive', 'single') AS date_type,
       nullif(metadata.internal_sender_description, '') AS scope_note,
       coalesce(len(t.rights_statements), 0)::INT AS rights_count,
       (len(metadata.record_creators) + 1)::INT AS agent_count
FROM catalogued_packages p JOIN distinct_transfers t ON t.url = p.transfer_url
WHERE made_component
