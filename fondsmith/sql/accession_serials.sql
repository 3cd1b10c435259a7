-- The well-formed accession identifiers in the catalogue.
SELECT split_part(identifier, '-', 1) AS accession_year,
       try_cast(split_part(identifier, '-', 2) AS BIGINT) AS serial
FROM catalog_accessions
WHERE regexp_full_match(identifier, '(?s)\d{4}-\d{1,18}(-.*)?')
