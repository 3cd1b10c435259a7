SELECT * FROM (
    SELECT url AS transfer_url, uri,
           unnest(['title', 'date_begin', 'date_end', 'extent_bytes', 'extent_files']) AS field,
           unnest([
               metadata.title,
               metadata.date_start,
               if(metadata.date_end > metadata.date_start, metadata.date_end, NULL),
               split_part(metadata.payload_oxum, '.', 1),
               split_part(metadata.payload_oxum, '.', 2)]) AS in_intake,
           unnest([
               o.title,
               [d."begin" FOR d IN dates IF d.label = 'creation'][1],
               [d."end" FOR d IN dates IF d.label = 'creation'][1],
               [e.number FOR e IN extents IF e.extent_type = 'bytes'][1],
               [e.number FOR e IN extents IF e.extent_type = 'files'][1]]) AS in_catalogue
    FROM checked_transfers JOIN component_descriptions o ON uri = archivesspace_identifier
    WHERE sound AND uri <> ''
)
WHERE in_intake IS DISTINCT FROM in_catalogue
