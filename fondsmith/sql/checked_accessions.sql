-- Accessions with their soundness and the instants of their dates.
SELECT a.*, starts.instant AS starts, ends.instant AS ends,
       url NOT IN (SELECT record_key FROM source_faults WHERE source = 'accession') AS sound,
       url NOT IN (SELECT record_key FROM unsound_rights WHERE source = 'accession') AS rights_sound
FROM accessions a
LEFT JOIN readable_times starts ON starts.text = a.start_date
LEFT JOIN readable_times ends ON ends.text = a.end_date
