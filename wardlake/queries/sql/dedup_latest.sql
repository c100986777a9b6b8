FROM (${cleanse_typed})
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, mrn, admit_datetime ORDER BY ${copy_precedence}) = 1
