-- Every act `a` of a source record.
SELECT source, record_key, statement_position,
       generate_subscripts(s.rights_granted, 1) - 1 AS act_position,
       unnest(s.rights_granted) AS a
FROM source_statements
