-- The transfers whose payload can be summed.
SELECT url,
       try_cast(split_part(metadata.payload_oxum, '.', 1) AS BIGINT) AS bytes,
       try_cast(split_part(metadata.payload_oxum, '.', 2) AS BIGINT) AS files
FROM distinct_transfers
WHERE regexp_full_match(metadata.payload_oxum, '\d{1,15}\.\d{1,15}')
