-- Every rights statement `s` of a source record.
SELECT source, record_key,
       generate_subscripts(rights_statements, 1) - 1 AS statement_position,
       unnest(rights_statements) AS s
FROM (
    SELECT 'accession' AS source, url AS record_key, rights_statements FROM accessions
    UNION ALL SELECT 'transfer', url, rights_statements FROM distinct_transfers
    UNION ALL SELECT 'package', identifier, rights_statements FROM packages
)
