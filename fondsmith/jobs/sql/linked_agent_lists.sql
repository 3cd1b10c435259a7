SELECT source, record_key, agent_position::INT AS agent_position, agent_type, name,
       'creator' AS role, NULL::VARCHAR AS relator, existing_uri AS existing_ref,
       coalesce(existing_uri, prefix || (last_number + dense_rank() OVER (
           PARTITION BY agent_type, existing_uri ORDER BY name))) AS ref
FROM source_mentions
ANTI JOIN source_faults USING (source, record_key)
LEFT JOIN findable_agents USING (agent_type, name)
JOIN agent_sequences USING (agent_type)
