SELECT accession_year, count(*) AS records, min(serial) AS lowest, max(serial) AS highest,
       highest - lowest + 1 - count(DISTINCT serial) AS unused,
       count(DISTINCT serial) FILTER (uses > 1) AS repeated,
       printf('%s:%03d', accession_year, highest + 1) AS next_number
FROM (SELECT *, count(*) OVER (PARTITION BY accession_year, serial) AS uses FROM accession_serials)
GROUP BY accession_year
