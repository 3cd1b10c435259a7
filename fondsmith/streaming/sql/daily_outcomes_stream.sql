SELECT service, make_timestamp(epoch_us(sent_at))::DATE AS event_day,
       count(*) FILTER (outcome = 'STARTED') AS started,
       count(*) FILTER (outcome = 'SUCCESS') AS succeeded,
       count(*) FILTER (outcome = 'FAILURE') AS failed,
       count(DISTINCT package_id) FILTER (outcome = 'FAILURE') AS failed_packages,
       count(*) FILTER (epoch_us(queued_at) - epoch_us(sent_at) > 3600000000) AS late,
       failed / nullif(succeeded + failed, 0) AS failure_rate
FROM distinct_messages
GROUP BY service, event_day
