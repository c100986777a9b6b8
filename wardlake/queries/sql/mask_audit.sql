SELECT column_name, mask_name
FROM column_masks
WHERE (table_schema, table_name) = ('gold', 'csv_admissions')
