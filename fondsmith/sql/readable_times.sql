-- Every text in a time field that can be read, with its instant in microseconds.
SELECT * FROM (
    SELECT text, epoch_us(try_cast(text AS TIMESTAMPTZ)) AS instant
    FROM (
        SELECT created_time AS text FROM packages
        UNION SELECT created_time FROM transfers
        UNION SELECT unnest(events).end_time FROM transfers
        UNION SELECT unnest([start_date, end_date]) FROM accessions
        UNION SELECT create_time FROM archival_objects
        UNION SELECT create_time FROM digital_objects
        UNION SELECT create_time FROM catalog_accessions
    )
    WHERE text NOT LIKE '0000%' AND regexp_full_match(
        text,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
)
WHERE instant IS NOT NULL
