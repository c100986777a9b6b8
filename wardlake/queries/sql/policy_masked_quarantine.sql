-- `alias` gives each column's name, under which the mask is looked up.
WITH policy AS (
    SELECT map(list(column_name), list(mask_name)) AS masks
    FROM column_masks
    WHERE (table_schema, table_name) = ('silver', 'csv_admission_quarantine')
      AND NOT EXISTS (
          FROM group_members WHERE (principal, group_name) = ('visitor', 'phi_authorized_users'))
)
SELECT CASE WHEN masks[alias(COLUMNS(stays.*))] IS NULL THEN COLUMNS(stays.*)
            WHEN masks[alias(COLUMNS(stays.*))] = 'mask_string'
            THEN cast_to_type(
                if(typeof(COLUMNS(stays.*)) = 'VARCHAR', 'REDACTED', NULL), COLUMNS(stays.*))
       END AS "\0"
FROM (${silver_quarantine}) AS stays, policy
