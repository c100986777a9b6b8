-- `levenshtein` counts bytes, so each pair's characters are first mapped to single bytes.
WITH people AS (
    SELECT tenant_id, mrn, date_of_birth, string_split(first_name || ' ' || last_name, '') AS name
    FROM (${named_stays})
    QUALIFY row_number() OVER (PARTITION BY tenant_id, mrn ORDER BY admit_datetime DESC) = 1
),
pairs AS (
    SELECT tenant_id, a.mrn AS mrn_a, b.mrn AS mrn_b, a.name AS name_a, b.name AS name_b,
           list_distinct(a.name || b.name) AS alphabet
    FROM people AS a JOIN people AS b USING (tenant_id, date_of_birth)
    WHERE a.mrn < b.mrn AND abs(len(a.name) - len(b.name)) <= 2
)
SELECT tenant_id, mrn_a, mrn_b, levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN name_a], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN name_b], '')
       )::INTEGER AS name_distance
FROM pairs
WHERE name_distance <= 2
