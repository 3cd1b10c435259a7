SELECT object_key, size_bytes, s.package_id,
       CASE WHEN s.package_id IS NULL THEN 'foreign'
            WHEN identifier IS NULL THEN 'unregistered'
            WHEN outcome IN ('SUCCESS', 'FAILURE') AND sent_at >= last_modified THEN 'leftover'
            ELSE 'waiting' END AS state,
       if(state = 'leftover', sent_at, NULL) AS finished_at
FROM (
    SELECT *,
        if(object_key LIKE '%.tar.gz', regexp_extract(object_key, '([^/]*)\.tar\.gz$', 1), NULL)
        AS package_id
    FROM staged_archives
) s
LEFT JOIN packages ON identifier = s.package_id
LEFT JOIN last_cataloguing_messages m ON m.package_id = s.package_id
