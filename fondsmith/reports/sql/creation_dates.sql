WITH ranges AS (
    SELECT 'accession' AS source, url AS record_key,
           try_cast(start_date[1:10] AS DATE) AS first_day,
           if(ends > starts, try_cast(end_date[1:10] AS DATE), NULL) AS last_day
    FROM checked_accessions WHERE starts IS NOT NULL AND ends IS NOT NULL
    UNION ALL
    SELECT 'transfer', url, starts.text::DATE, if(ends.text > starts.text, ends.text::DATE, NULL)
    FROM distinct_transfers
    JOIN readable_dates starts ON starts.text = metadata.date_start
    JOIN readable_dates ends ON ends.text = metadata.date_end
)
SELECT source, record_key, if(last_day IS NULL, 'single', 'inclusive') AS date_type,
       first_day::VARCHAR AS date_begin, last_day::VARCHAR AS date_end,
       array_to_string(
           [strftime(d, '%Y %B ') || lpad(day(d)::VARCHAR, 2, ' ') FOR d IN [first_day, last_day]],
           ' - ') AS expression,
       'creation' AS label
FROM ranges
