SELECT accession_url, count(*) AS packages,
       CASE WHEN count(old_accession) > 0 THEN 'reused'
            WHEN bool_or(made_accession) THEN 'created' ELSE 'blocked' END AS accession_action,
       CASE WHEN count(old_group) > 0 THEN 'reused'
            WHEN bool_or(made_group) THEN 'created' ELSE 'blocked' END AS group_action,
       min(identifier) FILTER (made_group) AS group_package,
       count(*) FILTER (made_component) AS components_created,
       count(*) FILTER (stages_passed < 4) AS packages_stopped,
       coalesce(min(old_accession), min(p.accession_uri)) AS accession_uri,
       coalesce(min(old_group), min(p.group_uri)) AS group_uri
FROM catalogued_packages p
WHERE accession_url IS NOT NULL
GROUP BY accession_url
