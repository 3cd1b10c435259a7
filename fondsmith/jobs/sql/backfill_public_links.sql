WITH relinked AS (
    SELECT d.uri, list_concat(
        list_filter(
            file_versions,
            lambda v: coalesce(v.use_statement, '') NOT IN ('iiif-manifest', 'download')),
        [{'file_uri': 'https://viewer.example/manifests/' || public_id,
          'use_statement': 'iiif-manifest'},
         {'file_uri': 'https://viewer.example/files/' || public_id, 'use_statement': 'download'}]
    ) AS versions
    FROM digital_objects d
    JOIN packages p ON p.identifier = d.digital_object_id AND p.origin = 'digitization'
    JOIN public_ids i ON i.uri = p.identifiers.archivesspace_archival_object
)
SELECT uri, (generate_subscripts(versions, 1) - 1)::INT AS version_position,
       unnest(versions).use_statement AS use_statement, unnest(versions).file_uri AS file_uri
FROM relinked
