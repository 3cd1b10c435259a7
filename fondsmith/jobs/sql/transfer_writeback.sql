SELECT url, c.uri IS NOT NULL AS component_created, transfer_url IS NOT NULL AS completed,
       if(completed, 90, process_status) AS process_status,
       if(component_created OR made_group, 0, coalesce(open_ends, 0))::INT AS open_ends,
       coalesce(c.uri, archivesspace_identifier) AS archivesspace_identifier,
       if(completed, group_uri, archivesspace_parent_identifier) AS archivesspace_parent_identifier
FROM distinct_transfers
LEFT JOIN made_records c ON c.kind = 'component' AND c.source = url
LEFT JOIN (
    SELECT transfer_url, group_uri, bool_or(made_group) AS made_group
    FROM catalogued_packages WHERE succeeded GROUP BY transfer_url, group_uri
) ON transfer_url = url
LEFT JOIN open_end_counts e ON e.source = 'transfer' AND e.record_key = url
