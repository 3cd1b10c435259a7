SELECT agent_type, name, count(*) AS mentions, (sum(count(*)) OVER ())::BIGINT AS total_mentions
FROM source_mentions WHERE valid
GROUP BY agent_type, name
QUALIFY mentions * 500 >= total_mentions
