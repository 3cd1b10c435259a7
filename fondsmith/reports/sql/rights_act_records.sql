SELECT source, record_key, statement_position::INT AS statement_position,
       act_position::INT AS act_position, a.act AS act_type, a.grant_restriction AS restriction,
       try_cast(a.start_date AS DATE) AS start_date, try_cast(a.end_date AS DATE) AS end_date,
       if(a.granted_note <> '', 'additional_information', NULL) AS note_type,
       nullif(a.granted_note, '') AS note
FROM source_acts ANTI JOIN unsound_rights USING (source, record_key)
