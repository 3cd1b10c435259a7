SELECT identifier, succeeded AS updated,
       (coalesce(len(i.archivesspace_digital_objects), 0) + succeeded::INT)::INT AS digital_objects,
       if(learns, accession_url, i.aurora_accession) AS aurora_accession,
       if(learns, resource, i.archivesspace_resource) AS archivesspace_resource,
       if(learns, accession_uri, i.archivesspace_accession) AS archivesspace_accession,
       if(learns, group_uri, i.archivesspace_group) AS archivesspace_group,
       if(learns, component_uri, i.archivesspace_archival_object) AS archivesspace_archival_object
FROM (SELECT *, identifiers AS i, succeeded AND intake AS learns FROM catalogued_packages)
