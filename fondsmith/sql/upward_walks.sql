-- Every archival object with every object `reached` from it through parents, itself first.
WITH RECURSIVE walk AS (
    SELECT uri, uri AS reached, nullif(parent.ref, '') AS next_uri, [uri] AS way
    FROM archival_objects
    UNION ALL
    SELECT w.uri, o.uri, nullif(o.parent.ref, ''), list_append(w.way, o.uri)
    FROM walk w JOIN archival_objects o ON o.uri = w.next_uri
    WHERE NOT list_contains(w.way, o.uri)
)
SELECT *, len(way) - 1 AS steps FROM walk
