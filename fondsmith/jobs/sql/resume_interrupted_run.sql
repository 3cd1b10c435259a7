SELECT identifier, outcome, succeeded::BIGINT AS new_instances,
       coalesce(len(identifiers.archivesspace_digital_objects), 0) + new_instances
           AS listed_objects,
       2::BIGINT AS messages
FROM catalogued_packages
