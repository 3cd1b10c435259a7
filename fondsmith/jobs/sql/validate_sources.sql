SELECT source, record_key, field, problem FROM source_faults
UNION ALL
SELECT source, record_key, 'rights_statements', 'unsound' FROM unsound_rights
