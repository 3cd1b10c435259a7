SELECT identifier AS digital_object_id, object_title AS title, origin = 'digitization' AS publish,
       aip_uri,
       if(publish, 'https://viewer.example/manifests/' || public_id, NULL) AS manifest_uri,
       if(publish, 'https://viewer.example/files/' || public_id, NULL) AS download_uri,
       'digital_object' AS jsonmodel_type, '/repositories/2' AS repository
FROM judged_packages LEFT JOIN public_ids ON uri = object_uri
WHERE stages_passed > 4
