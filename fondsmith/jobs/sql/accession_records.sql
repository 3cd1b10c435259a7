SELECT url AS external_id, 'aurora' AS external_source, title, accession_date, acquisition_type,
       language, description AS content_description,
       access_restrictions AS access_restrictions_note, use_restrictions AS use_restrictions_note,
       resource AS related_resource,
       extent_size::VARCHAR AS extent_bytes, extent_files::VARCHAR AS extent_files,
       if(ends > starts, 'inclusive', 'single') AS date_type,
       start_date[1:10] AS date_begin, if(ends > starts, end_date[1:10], NULL) AS date_end,
       coalesce(len(rights_statements), 0)::INT AS rights_count,
       (len(creators) + 1)::INT AS agent_count, '/repositories/2' AS repository, false AS publish
FROM checked_accessions
WHERE sound AND rights_sound AND coalesce(archivesspace_identifier, '') = ''
