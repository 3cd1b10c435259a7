SELECT if(kind = 'group', 'recordgrp', 'file') AS level, source AS source_url,
       identifier AS package_id, uri, if(kind = 'component', group_uri, NULL) AS parent_uri
FROM made_records JOIN catalogued_packages USING (turn)
WHERE kind IN ('group', 'component')
