WITH bans AS (
    SELECT h.ref AS uri, 'archival_object' AS source, c.uri AS record_key,
           a.start_date AS starts, a.end_date AS ends
    FROM catalogue_acts c JOIN held_objects h ON h.uri = c.uri
    WHERE a.act_type = 'publish' AND a.restriction = 'disallow'
    UNION ALL
    SELECT uri, source, record_key, a.start_date, a.end_date
    FROM source_acts JOIN digital_objects ON digital_object_id = record_key
    WHERE source = 'package' AND a.act = 'publish' AND a.grant_restriction = 'disallow'
)
SELECT uri, source, record_key, count(*) AS bans
FROM bans JOIN digital_objects USING (uri)
WHERE publish
  AND (starts IS NULL OR starts IN (SELECT text FROM readable_dates WHERE text <= '2025-07-01'))
  AND (coalesce(ends, 'open') = 'open'
       OR ends IN (SELECT text FROM readable_dates WHERE text >= '2025-07-01'))
GROUP BY ALL
