WITH added AS (
    SELECT object_uri AS uri, count(*) AS added, arg_max(identifier, turn) AS last_package,
           arg_min({'id': identifier, 'rights': len(rights_statements)}, turn)
               FILTER (NOT intake AND len(rights_statements) > 0) AS giver
    FROM catalogued_packages WHERE succeeded GROUP BY object_uri
)
SELECT uri, coalesce(added, 0)::INT AS instances_added, last_package,
       if(len(rights_statements) = 0, giver.id, NULL) AS rights_from,
       (coalesce(len(instances), 0) + instances_added)::INT AS instance_count,
       if(rights_from IS NULL, coalesce(len(rights_statements), 0), giver.rights)::INT
           AS rights_count
FROM archival_objects LEFT JOIN added USING (uri)
