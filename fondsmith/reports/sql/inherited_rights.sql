WITH nearest AS (
    SELECT w.uri, reached AS rights_uri, steps::INT AS distance,
           coalesce(array_to_string(
               list_sort(list_distinct([s.rights_type FOR s IN rights_statements])), '|'), '')
               AS rights_types,
           reached IN (SELECT uri FROM catalogue_acts
                       WHERE a.act_type = 'publish' AND a.restriction = 'disallow')
               AS restricts_publishing
    FROM upward_walks w JOIN archival_objects o ON o.uri = w.reached
    WHERE len(rights_statements) > 0
    QUALIFY steps = min(steps) OVER (PARTITION BY w.uri)
)
SELECT uri, rights_uri, distance, rights_types, restricts_publishing
FROM archival_objects LEFT JOIN nearest USING (uri)
