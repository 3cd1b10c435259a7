WITH failed AS (
    SELECT service, package_id,
           regexp_replace(
               replace(split_part(coalesce(message, ''), chr(10), 1), package_id, '<id>'),
               '[0-9]+', '#', 'g') AS reason,
           count(*) AS times, min(sent_at) AS earliest, max(sent_at) AS latest
    FROM distinct_messages WHERE outcome = 'FAILURE' GROUP BY ALL
)
SELECT service, reason, sum(times)::BIGINT AS failures, count(*) AS packages,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM status_messages s
           WHERE s.service = f.service AND s.package_id = f.package_id
             AND s.outcome = 'SUCCESS' AND s.sent_at > f.latest)) AS recovered,
       min(earliest) AS first_seen, max(latest) AS last_seen,
       (rank() OVER (PARTITION BY service ORDER BY count(*) DESC))::INT AS reason_rank
FROM failed f
GROUP BY service, reason
