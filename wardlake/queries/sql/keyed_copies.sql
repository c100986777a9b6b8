-- The cleansed rows that say which stay they describe.
FROM (${cleanse_typed}) WHERE mrn <> '' AND admit_datetime IS NOT NULL
