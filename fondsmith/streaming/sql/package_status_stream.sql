SELECT package_id, service, outcome, message, sent_at AS updated_at,
       min(sent_at) OVER history AS first_seen,
       count(*) FILTER (outcome = 'STARTED') OVER history AS starts,
       count(*) FILTER (outcome = 'FAILURE') OVER history AS failures
FROM distinct_messages
WINDOW history AS (PARTITION BY package_id, service)
QUALIFY row_number() OVER (history ORDER BY sent_at DESC, message_id DESC) = 1
