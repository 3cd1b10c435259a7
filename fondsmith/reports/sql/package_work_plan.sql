SELECT identifier, if(intake, 'intake', 'direct') AS route, transfer_url, accession_url,
       if(accession_url IS NULL, NULL, old_accession IS NULL) AS needs_accession,
       if(accession_url IS NULL, NULL, old_group IS NULL) AS needs_group,
       if(accession_url IS NULL, NULL, old_component IS NULL) AS needs_component,
       coalesce(len(identifiers.archivesspace_digital_objects), 0) > 0 AS catalogued_before
FROM judged_packages
