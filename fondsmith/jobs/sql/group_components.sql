SELECT a.url AS external_id, p.identifier AS donor_package, a.title, a.language, a.resource,
       'recordgrp' AS level, false AS publish,
       a.extent_size::VARCHAR AS extent_bytes, a.extent_files::VARCHAR AS extent_files,
       coalesce(len(t.rights_statements), 0)::INT AS rights_count,
       coalesce(array_to_string([lower(s.rights_basis) FOR s IN t.rights_statements], '|'), '')
           AS rights_types,
       concat_ws('|',
           if(a.access_restrictions <> '', 'accessrestrict', NULL),
           if(a.use_restrictions <> '', 'userestrict', NULL),
           if(a.description <> '', 'scopecontent', NULL),
           if(a.appraisal_note <> '', 'general_note', NULL)) AS note_types
FROM catalogued_packages p
JOIN accessions a ON a.url = p.accession_url
JOIN distinct_transfers t ON t.url = p.transfer_url
WHERE made_group
