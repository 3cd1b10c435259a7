SELECT identifier, outcome, failed_stage,
       accession_uri, group_uri, component_uri, digital_object_uri
FROM catalogued_packages
