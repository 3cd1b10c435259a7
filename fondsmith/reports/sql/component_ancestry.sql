WITH ended AS (
    SELECT *, CASE WHEN next_uri IS NULL THEN 'rooted'
                   WHEN list_contains(way, next_uri) THEN 'looped' ELSE 'orphaned' END AS status
    FROM upward_walks
    QUALIFY steps = max(steps) OVER (PARTITION BY uri)
), hidden AS (
    SELECT w.uri FROM upward_walks w JOIN archival_objects o ON o.uri = w.reached
    WHERE steps > 0 AND publish IS NOT TRUE
)
SELECT uri, status, if(status = 'rooted', steps, NULL)::INT AS depth,
       if(status = 'rooted', reached, NULL) AS top_uri,
       if(status = 'rooted', coalesce(array_to_string(way[2:], '|'), ''), NULL) AS ancestors,
       if(status = 'rooted', uri IN (FROM hidden), NULL) AS has_unpublished_ancestor
FROM ended
