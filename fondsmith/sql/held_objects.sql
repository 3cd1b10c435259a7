-- Each archival object with each digital object that one of its instances names.
SELECT DISTINCT uri, i.digital_object.ref AS ref
FROM (SELECT uri, unnest(instances) AS i FROM archival_objects)
WHERE i.digital_object.ref IS NOT NULL
