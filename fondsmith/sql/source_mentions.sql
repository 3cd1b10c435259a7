-- The creators of each accession and transfer in order, then its organization.
WITH records AS (
    SELECT 'accession' AS source, url AS record_key, creators, organization FROM accessions
    UNION ALL
    SELECT 'transfer', url, metadata.record_creators, metadata.source_organization
    FROM distinct_transfers
)
SELECT *,
       name IS NOT NULL AND coalesce(agent_type, '') IN ('person', 'organization', 'family')
           AS valid
FROM (
    SELECT source, record_key, generate_subscripts(creators, 1) - 1 AS agent_position,
           unnest(creators).type AS agent_type, unnest(creators).name AS name, true AS is_creator
    FROM records
    UNION ALL
    SELECT source, record_key, coalesce(len(creators), 0), 'organization', organization, false
    FROM records
)
