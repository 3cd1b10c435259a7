WITH received AS (
    SELECT accession_url, t.url, process_status, bytes, files,
           first_day.text AS first_day, last_day.text AS last_day
    FROM checked_transfers t
    LEFT JOIN measured_payloads USING (url)
    LEFT JOIN readable_dates first_day ON first_day.text = metadata.date_start
    LEFT JOIN readable_dates last_day ON last_day.text = metadata.date_end
)
SELECT a.url, count(r.url) AS transfers, count(*) FILTER (r.process_status = 90) AS complete,
       count(r.url) - count(bytes) AS unmeasured,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(files), 0)::BIGINT AS total_files,
       if(extent_size IS NULL OR extent_files IS NULL, NULL,
          total_bytes = extent_size AND total_files = extent_files) AS extent_matches,
       if(starts IS NULL OR ends IS NULL, NULL,
          count(*) FILTER (first_day < start_date[1:10] OR last_day > end_date[1:10])
       ) AS outside_dates
FROM checked_accessions a LEFT JOIN received r ON r.accession_url = a.url
GROUP BY a.url, extent_size, extent_files, starts, ends
