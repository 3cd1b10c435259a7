SELECT message_id, package_id, service, sent_at AS started_at, sent_at + INTERVAL 1 HOUR AS deadline
FROM distinct_messages s
WHERE outcome = 'STARTED'
  AND sent_at + INTERVAL 1 HOUR < (SELECT max(sent_at) FROM status_messages)
  AND NOT EXISTS (
      SELECT 1 FROM status_messages e
      WHERE e.package_id = s.package_id AND e.service = s.service
        AND e.outcome IN ('SUCCESS', 'FAILURE')
        AND e.sent_at BETWEEN s.sent_at AND s.sent_at + INTERVAL 1 HOUR)
