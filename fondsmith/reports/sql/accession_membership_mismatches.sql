WITH listed AS (
    SELECT DISTINCT e.accession_url, l.url AS transfer_url
    FROM (SELECT url AS accession_url, unnest(a.transfers).url AS link FROM accessions a) e
    JOIN resolved_links l USING (link)
), claimed AS (
    SELECT accession_url, url AS transfer_url FROM checked_transfers WHERE accession_url IS NOT NULL
)
SELECT m.*, t.accession_url AS claimed_accession
FROM (
    SELECT *, 'not_claimed' AS problem FROM (FROM listed EXCEPT FROM claimed)
    UNION ALL
    SELECT *, 'not_listed' FROM (FROM claimed EXCEPT FROM listed)
) m
JOIN checked_transfers t ON t.url = m.transfer_url
