-- Each status message once.
SELECT DISTINCT * FROM status_messages
