-- Transfers with their soundness and the accession that they link to, if it exists.
SELECT t.*, a.url AS accession_url,
       t.url NOT IN (SELECT record_key FROM source_faults WHERE source = 'transfer') AS sound,
       t.url NOT IN (SELECT record_key FROM unsound_rights WHERE source = 'transfer')
           AS rights_sound
FROM distinct_transfers t
LEFT JOIN resolved_links l ON l.link = t.accession
LEFT JOIN accessions a ON a.url = l.url
