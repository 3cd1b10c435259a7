SELECT url, r.uri IS NOT NULL AS record_created, g.uri IS NOT NULL AS group_created,
       if(record_created, 30, process_status) AS process_status,
       if(record_created, 0, coalesce(open_ends, 0))::INT AS open_ends,
       coalesce(
           printf('2025:%03d', r.place + (
               SELECT coalesce(max(serial), 0) FROM accession_serials WHERE accession_year = '2025'
           )),
           accession_number) AS accession_number,
       coalesce(r.uri, archivesspace_identifier) AS archivesspace_identifier,
       coalesce(g.uri, archivesspace_group_identifier) AS archivesspace_group_identifier
FROM accessions
LEFT JOIN made_records r ON r.kind = 'accession' AND r.source = url
LEFT JOIN made_records g ON g.kind = 'group' AND g.source = url
LEFT JOIN open_end_counts e ON e.source = 'accession' AND e.record_key = url
