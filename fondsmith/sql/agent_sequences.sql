-- Where the URIs of each type of agent stand.
SELECT agent_type, prefix, last_number
FROM last_uri_numbers
JOIN (VALUES
    ('person', '/agents/people/'),
    ('organization', '/agents/corporate_entities/'),
    ('family', '/agents/families/')
) AS paths(agent_type, prefix) USING (prefix)
