SELECT source, record_key, statement_position::INT AS statement_position,
       nullif(lower(s.rights_basis), '') AS rights_type,
       nullif(lower(s.other_basis), '') AS other_rights_basis,
       nullif(upper(s.jurisdiction), '') AS jurisdiction,
       s.copyright_status AS status, s.terms AS license_terms,
       s.statute_citation AS statute_citation,
       try_cast(s.determination_date AS DATE) AS determination_date,
       try_cast(s.start_date AS DATE) AS start_date, try_cast(s.end_date AS DATE) AS end_date,
       'type_note' AS note_type, s.basis_note AS note, len(s.rights_granted)::INT AS act_count
FROM source_statements ANTI JOIN unsound_rights USING (source, record_key)
