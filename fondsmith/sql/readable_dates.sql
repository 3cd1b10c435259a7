-- Every text in a date field that can be read. Such texts sort in the order of their days.
SELECT text
FROM (
    SELECT unnest([metadata.date_start, metadata.date_end]) AS text FROM transfers
    UNION SELECT unnest([s.determination_date, s.start_date, s.end_date]) FROM source_statements
    UNION SELECT unnest([a.start_date, a.end_date]) FROM source_acts
    UNION SELECT unnest([a.start_date, a.end_date]) FROM catalogue_acts
)
WHERE text NOT LIKE '0000%'
  AND regexp_full_match(text, '\d{4}-\d\d-\d\d')
  AND try_cast(text AS DATE) IS NOT NULL
