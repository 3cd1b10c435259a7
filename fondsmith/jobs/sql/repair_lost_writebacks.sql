WITH claims AS (
    SELECT 'accession' AS kind, uri, create_time, unnest(external_ids) AS id FROM catalog_accessions
    UNION ALL
    SELECT if(level = 'file', 'component', 'group'), uri, create_time, unnest(external_ids)
    FROM archival_objects WHERE level IN ('recordgrp', 'file')
), blanks AS (
    SELECT 'accession' AS kind, url FROM accessions
    WHERE coalesce(archivesspace_identifier, '') = ''
    UNION SELECT 'group', url FROM accessions
    WHERE coalesce(archivesspace_group_identifier, '') = ''
    UNION SELECT 'component', url FROM transfers WHERE coalesce(archivesspace_identifier, '') = ''
)
SELECT kind, url AS source_url, count(DISTINCT uri) AS candidates,
       first(uri ORDER BY instant NULLS LAST, uri) AS recovered_uri
FROM claims
JOIN resolved_links ON link = id.external_id
JOIN blanks USING (kind, url)
LEFT JOIN readable_times ON text = create_time
WHERE id.source = 'aurora'
GROUP BY kind, url
