-- Every act `a` of an archival object.
SELECT uri, unnest(s.acts) AS a
FROM (SELECT uri, unnest(rights_statements) AS s FROM archival_objects)
