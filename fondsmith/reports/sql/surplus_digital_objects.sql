SELECT uri, digital_object_id, if(holders = 0, 'unattached', 'duplicate') AS reason, holders,
       first_value(if(holders > 0, uri, NULL)) OVER (
           PARTITION BY digital_object_id ORDER BY holders = 0, instant NULLS LAST, uri) AS keep_uri
FROM (
    SELECT *, (SELECT count(*) FROM held_objects h WHERE h.ref = d.uri) AS holders
    FROM digital_objects d
)
LEFT JOIN readable_times ON text = create_time
QUALIFY uri IS DISTINCT FROM keep_uri
