SELECT identifier, a.act AS act, count(*) AS acts,
       CASE WHEN bool_or(a.grant_restriction = 'disallow') THEN 'disallow'
            WHEN bool_and(a.grant_restriction = 'allow') THEN 'allow'
            ELSE 'conditional' END AS decision,
       decision = 'disallow' AND bool_or(a.grant_restriction = 'allow') AS conflict,
       try_cast(max(coalesce(a.end_date, 'open')) FILTER (a.grant_restriction = 'disallow') AS DATE)
           AS blocked_until
FROM source_acts
ANTI JOIN unsound_rights USING (source, record_key)
JOIN judged_packages
  ON source = if(intake, 'transfer', 'package')
 AND record_key = if(intake, transfer_url, identifier)
WHERE coalesce(a.start_date, '') <= '2025-07-01' AND coalesce(a.end_date, 'open') >= '2025-07-01'
GROUP BY identifier, a.act
