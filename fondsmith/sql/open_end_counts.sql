-- How many statements and acts of each source record end open.
SELECT source, record_key, count(*) AS open_ends
FROM (
    SELECT source, record_key FROM source_statements WHERE lower(s.end_date) = 'open'
    UNION ALL SELECT source, record_key FROM source_acts WHERE a.end_date = 'open'
)
GROUP BY ALL
