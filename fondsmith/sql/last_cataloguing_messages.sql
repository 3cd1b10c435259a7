-- The last message that cataloguing sent about each package.
SELECT * FROM distinct_messages
WHERE service = 'cataloguing'
QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY sent_at DESC, message_id DESC) = 1
