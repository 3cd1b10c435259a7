SELECT reached AS uri, count(DISTINCT w.uri) AS members, count(DISTINCT h.uri) AS digitized,
       count(DISTINCT ref) AS digital_objects, digitized / members AS coverage
FROM upward_walks w LEFT JOIN held_objects h ON h.uri = w.uri AND ref <> ''
GROUP BY reached
HAVING members > 1
