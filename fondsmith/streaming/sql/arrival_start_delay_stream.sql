SELECT a.message_id, a.package_id, a.sent_at AS requested_at, min(s.sent_at) AS started_at,
       (epoch_us(started_at) - epoch_us(requested_at)) // 1000 AS delay_ms
FROM package_arrivals a
LEFT JOIN (SELECT * FROM status_messages WHERE service = 'cataloguing' AND outcome = 'STARTED') s
       ON s.package_id = a.package_id
      AND s.sent_at BETWEEN a.sent_at AND a.sent_at + INTERVAL 1 HOUR
WHERE a.package_id IS NOT NULL
GROUP BY a.message_id, a.package_id, a.sent_at
