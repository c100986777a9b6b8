SELECT reader, admission_id, date_of_birth FROM (${gold_masking})
