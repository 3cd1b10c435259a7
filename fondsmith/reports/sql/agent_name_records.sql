WITH names AS (
    SELECT DISTINCT agent_type AS creator_type, name,
           CASE WHEN contains(name, ', ') THEN [
                    regexp_extract(name, '(?s)^(.*), (.*)$', 1),
                    regexp_extract(name, '(?s)^(.*), (.*)$', 2)]
                WHEN contains(name, ' ') THEN [
                    regexp_extract(name, '(?s)^(.*) (.*)$', 2),
                    regexp_extract(name, '(?s)^(.*) (.*)$', 1)]
                ELSE [name, ''] END AS parts
    FROM source_mentions WHERE valid
)
SELECT creator_type, name,
       if(creator_type = 'organization', 'agent_corporate_entity', 'agent_' || creator_type)
           AS agent_type,
       CASE creator_type WHEN 'person' THEN parts[1] WHEN 'organization' THEN name END
           AS primary_name,
       if(creator_type = 'person', parts[2], NULL) AS rest_of_name,
       if(creator_type = 'family', name, NULL) AS family_name,
       if(creator_type = 'person', 'inverted', NULL) AS name_order,
       'dacs' AS rules, 'local' AS source, true AS sort_name_auto_generate
FROM names
