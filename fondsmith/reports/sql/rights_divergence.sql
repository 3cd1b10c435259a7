WITH profiles AS (
    SELECT source, record_key, list_sort(list_distinct(list(json_array(
        lower(s.rights_basis), s.start_date, try_cast(s.end_date AS DATE),
        list_sort(list_distinct([
            json_array(
                a.act, a.grant_restriction, a.start_date, nullif(a.end_date, 'open'))::VARCHAR
            FOR a IN s.rights_granted]))
    )::VARCHAR))) AS profile
    FROM source_statements GROUP BY ALL
), compared AS (
    SELECT t.accession_url, t.url, coalesce(theirs.profile, []) AS profile,
           theirs.profile IS DISTINCT FROM own.profile AS differs
    FROM checked_transfers t
    JOIN checked_accessions a ON a.url = t.accession_url
    LEFT JOIN profiles theirs ON theirs.source = 'transfer' AND theirs.record_key = t.url
    LEFT JOIN profiles own ON own.source = 'accession' AND own.record_key = a.url
    WHERE t.rights_sound AND a.rights_sound
)
SELECT accession_url, count(*) AS transfers, count(DISTINCT profile) AS profiles,
       count(*) FILTER (differs) AS differing, min(url) FILTER (differs) AS first_differing
FROM compared GROUP BY accession_url
