SELECT identifier AS package_id, coalesce(identifiers.archivematica_uuid, uuid) AS aip_uuid,
       CASE WHEN identifier IS NULL THEN 'unregistered'
            WHEN error_code IS NULL AND resource_uri IS NOT NULL THEN 'stored'
            WHEN uuid IS NOT NULL THEN 'error'
            WHEN coalesce(aip_uuid, '') = '' THEN 'no_uuid'
            ELSE 'missing' END AS status,
       size_bytes, error_code
FROM packages FULL JOIN aips ON uuid = identifiers.archivematica_uuid
