WITH used(source, record_key, vocabulary, term) AS (
    SELECT source, record_key, 'creator_type', agent_type FROM source_mentions WHERE is_creator
    UNION ALL
    SELECT 'archival_object', * FROM (
        SELECT uri, 'level', level FROM archival_objects
        UNION ALL SELECT uri, 'date_type', unnest(dates).date_type FROM archival_objects
        UNION ALL SELECT uri, 'date_label', unnest(dates).label FROM archival_objects
        UNION ALL SELECT uri, 'extent_type', unnest(extents).extent_type FROM archival_objects
        UNION ALL SELECT uri, 'portion', unnest(extents).portion FROM archival_objects
        UNION ALL SELECT uri, 'agent_role', unnest(linked_agents).role FROM archival_objects
        UNION ALL SELECT uri, 'relator', unnest(linked_agents).relator FROM archival_objects
        UNION ALL SELECT uri, 'instance_type', unnest(instances).instance_type FROM archival_objects
        UNION ALL
        SELECT uri, 'container_type', unnest(instances).sub_container.type_2 FROM archival_objects
    )
)
SELECT source, record_key, vocabulary, term AS bad_value, count(*) AS occurrences
FROM used ANTI JOIN vocabularies USING (vocabulary, term)
WHERE term IS NOT NULL
GROUP BY ALL
