WITH received AS (
    SELECT nullif(metadata.source_organization, '') AS organization,
           nullif(metadata.record_type, '') AS record_type, process_status, bytes, files
    FROM distinct_transfers LEFT JOIN measured_payloads USING (url)
)
SELECT CASE grouping(organization, record_type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'organization' ELSE 'total' END AS grain,
       organization, record_type, count(*) AS transfers,
       count(*) FILTER (process_status = 90) AS complete,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(files), 0)::BIGINT AS total_files,
       coalesce(sum(bytes), 0) / (SELECT nullif(sum(bytes), 0) FROM received) AS byte_share
FROM received
GROUP BY ROLLUP (organization, record_type)
