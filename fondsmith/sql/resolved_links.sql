-- Every intake link, with the url that it stands for.
SELECT link, 'https://intake.example/api/' || parts[-2] || '/' || parts[-1] || '/' AS url
FROM (
    SELECT link, string_split(rtrim(split_part(link, '?', 1), '/'), '/') AS parts
    FROM (
        SELECT identifiers.aurora_package AS link FROM packages
        UNION SELECT accession FROM transfers
        UNION SELECT unnest(a.transfers).url FROM accessions a
        UNION SELECT unnest(external_ids).external_id FROM archival_objects
        UNION SELECT unnest(external_ids).external_id FROM catalog_accessions
    )
)
WHERE len(parts) >= 2
