WITH sequenced AS (
    SELECT *, count(*) FILTER (outcome = 'STARTED') OVER history AS attempt,
           lead(outcome) OVER history AS next_outcome, lead(sent_at) OVER history AS next_sent_at
    FROM distinct_messages
    WINDOW history AS (PARTITION BY package_id, service ORDER BY sent_at, message_id)
)
SELECT message_id, package_id, service, attempt, sent_at AS started_at,
       CASE WHEN next_outcome IN ('SUCCESS', 'FAILURE') THEN next_outcome
            WHEN next_outcome IS NULL THEN 'open' ELSE 'abandoned' END AS result,
       if(next_outcome IN ('SUCCESS', 'FAILURE'), next_sent_at, NULL) AS ended_at,
       (epoch_us(ended_at) - epoch_us(sent_at)) // 1000 AS duration_ms
FROM sequenced WHERE outcome = 'STARTED'
