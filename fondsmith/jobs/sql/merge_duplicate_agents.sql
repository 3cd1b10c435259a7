WITH agents AS (
    SELECT uri, agent_type, title, count(ref) AS links,
           list_sort(regexp_extract_all(lower(nfc_normalize(title)), '[\p{L}\p{N}]+')) AS words
    FROM catalog_agents
    LEFT JOIN (SELECT unnest(linked_agents).ref AS ref FROM archival_objects) ON ref = uri
    GROUP BY uri, agent_type, title
)
SELECT uri, agent_type, title, links,
       first_value(uri) OVER variants AS keep_uri, first_value(title) OVER variants AS keep_title
FROM agents
WHERE len(words) > 0
WINDOW variants AS (PARTITION BY agent_type, words ORDER BY links DESC, uri)
QUALIFY uri <> keep_uri
