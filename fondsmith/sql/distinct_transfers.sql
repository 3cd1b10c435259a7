-- Each transfer once.
SELECT DISTINCT ON (url) * FROM transfers
