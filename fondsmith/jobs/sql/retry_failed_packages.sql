SELECT identifier, m.outcome AS last_outcome,
       (SELECT count(*) FROM distinct_messages f
        WHERE f.package_id = identifier AND f.service = 'cataloguing' AND f.outcome = 'FAILURE')
           AS earlier_failures,
       p.outcome,
       if(succeeded AND intake, list_count([old_accession, old_group, old_component]), NULL)::INT
           AS records_reused,
       if(succeeded,
          prefix || (last_number + sum((stages_passed > 4)::INT) OVER (ORDER BY turn)),
          NULL) AS digital_object_uri
FROM catalogued_packages p
JOIN last_cataloguing_messages m ON m.package_id = p.identifier
JOIN last_uri_numbers ON prefix = '/repositories/2/digital_objects/'
WHERE m.outcome <> 'SUCCESS'
