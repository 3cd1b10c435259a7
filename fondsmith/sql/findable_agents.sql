-- The agent that a search for each type and name gives.
SELECT agent_type, title AS name, uri AS existing_uri, if(is_indexed, 'index', 'recent') AS found_by
FROM catalog_agents
WHERE is_indexed OR modified >= TIMESTAMPTZ '2025-06-30 23:54:00+00'
QUALIFY row_number() OVER (PARTITION BY agent_type, title ORDER BY is_indexed DESC, uri) = 1
