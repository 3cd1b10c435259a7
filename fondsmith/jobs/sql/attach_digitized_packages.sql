SELECT identifier, failed_stage,
       if(stages_passed > 4,
          prefix || (last_number + sum((stages_passed > 4)::INT) OVER (ORDER BY turn)),
          NULL) AS digital_object_uri,
       if(stages_passed > 4, origin = 'digitization', NULL) AS publish,
       if(succeeded, len(o.instances) + sum(succeeded::INT) OVER queue - 1, NULL)::INT
           AS instance_position,
       coalesce(
           len(o.rights_statements) = 0
               AND turn = min(turn) FILTER (succeeded AND len(p.rights_statements) > 0) OVER queue,
           false) AS gave_rights
FROM catalogued_packages p
LEFT JOIN archival_objects o ON o.uri = p.object_uri
JOIN last_uri_numbers ON prefix = '/repositories/2/digital_objects/'
WHERE NOT intake
WINDOW queue AS (PARTITION BY object_uri ORDER BY turn)
