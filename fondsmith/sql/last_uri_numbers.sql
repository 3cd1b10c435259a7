-- The largest number in use after each URI prefix.
SELECT prefix, coalesce(max(number), 0) AS last_number
FROM (VALUES
    ('/repositories/2/accessions/'), ('/repositories/2/archival_objects/'),
    ('/repositories/2/digital_objects/'),
    ('/agents/people/'), ('/agents/corporate_entities/'), ('/agents/families/')
) AS known(prefix)
LEFT JOIN (
    SELECT rtrim(uri, '0123456789') AS prefix,
           try_cast(regexp_extract(uri, '/(\d{1,18})$', 1) AS BIGINT) AS number
    FROM (
        SELECT uri FROM catalog_accessions
        UNION ALL SELECT uri FROM archival_objects
        UNION ALL SELECT uri FROM catalog_agents
        UNION ALL SELECT uri FROM digital_objects
        UNION ALL SELECT unnest(identifiers.archivesspace_digital_objects) FROM packages
        UNION ALL SELECT ref FROM held_objects
        UNION ALL SELECT archivesspace_identifier FROM accessions
        UNION ALL SELECT identifiers.archivesspace_accession FROM packages
        UNION ALL SELECT unnest([link.ref FOR link IN linked_agents]) FROM archival_objects
    )
) USING (prefix)
GROUP BY prefix
