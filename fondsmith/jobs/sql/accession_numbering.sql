WITH numbered AS (
    SELECT source AS url, turn, place + (
        SELECT coalesce(max(serial), 0) FROM accession_serials WHERE accession_year = '2025'
    ) AS number
    FROM made_records WHERE kind = 'accession'
)
SELECT url, identifier AS first_package, '2025' AS id_0, printf('%03d', number) AS id_1,
       '2025:' || id_1 AS accession_number, a.accession_number AS replaced_number
FROM numbered JOIN judged_packages USING (turn) JOIN accessions a USING (url)
