WITH releases AS (
    SELECT record_key AS url, try_cast(max(coalesce(a.end_date, 'open')) AS DATE) AS released
    FROM source_acts ANTI JOIN unsound_rights USING (source, record_key)
    WHERE source = 'transfer' AND a.act IN ('publish', 'disseminate')
      AND a.grant_restriction = 'disallow' AND coalesce(a.end_date, 'open') >= '2025-07-01'
    GROUP BY record_key
), years AS (
    SELECT metadata.source_organization AS organization, year(released)::INT AS release_year,
           count(*) AS transfers, min(released) AS first_release
    FROM releases JOIN distinct_transfers USING (url)
    GROUP BY 1, 2
)
SELECT *, if(release_year IS NULL, NULL,
             sum(transfers) OVER (PARTITION BY organization ORDER BY release_year NULLS LAST)
          )::BIGINT AS released_so_far
FROM years
