WITH moves AS (
    SELECT lag(e.summary) OVER history AS from_step, e.summary AS to_step, e.type AS type,
           (instant - lag(instant) OVER history) / 1e6 AS seconds
    FROM (
        SELECT url, generate_subscripts(events, 1) AS place, unnest(events) AS e
        FROM distinct_transfers
    )
    JOIN readable_times ON text = e.end_time
    WINDOW history AS (PARTITION BY url ORDER BY instant, place DESC)
)
SELECT from_step, to_step, count(*) AS moves, count(*) FILTER (type = 'Reject') AS rejected,
       favg(seconds) AS mean_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM moves WHERE seconds IS NOT NULL
GROUP BY from_step, to_step
