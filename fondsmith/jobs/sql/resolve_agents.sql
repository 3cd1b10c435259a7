SELECT agent_type, name, mentions, coalesce(found_by, 'created') AS found_by, existing_uri,
       coalesce(existing_uri, prefix || (last_number + row_number() OVER (
           PARTITION BY agent_type, existing_uri ORDER BY name))) AS uri
FROM (SELECT agent_type, name, count(*) AS mentions FROM source_mentions WHERE valid GROUP BY ALL)
LEFT JOIN findable_agents USING (agent_type, name)
JOIN agent_sequences USING (agent_type)
