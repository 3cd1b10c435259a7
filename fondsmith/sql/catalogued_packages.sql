-- Each package with its outcome and the URIs of the stages that it passes.
SELECT p.*,
       stages_passed = 6 AS succeeded,
       if(stages_passed = 6, 'SUCCESS', 'FAILURE') AS outcome,
       ['read', 'accession', 'group', 'component', 'digital_object', 'link'][stages_passed + 1]
           AS failed_stage,
       if(stages_passed > 1, coalesce(old_accession, a.uri), NULL) AS accession_uri,
       if(stages_passed > 2, coalesce(old_group, g.uri), NULL) AS group_uri,
       if(stages_passed > 3, coalesce(old_component, c.uri), NULL) AS component_uri,
       d.uri AS digital_object_uri,
       coalesce(a.turn = p.turn, false) AS made_accession,
       coalesce(g.turn = p.turn, false) AS made_group,
       coalesce(c.turn = p.turn, false) AS made_component
FROM judged_packages p
LEFT JOIN made_records a ON a.kind = 'accession' AND a.source = p.accession_url
LEFT JOIN made_records g ON g.kind = 'group' AND g.source = p.accession_url
LEFT JOIN made_records c ON c.kind = 'component' AND c.source = p.transfer_url
LEFT JOIN made_records d ON d.kind = 'digital_object' AND d.source = p.identifier
