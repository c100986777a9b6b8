SELECT * EXCLUDE (reader) FROM (${gold_masking}) WHERE reader = 'analyst'
