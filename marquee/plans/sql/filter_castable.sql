-- Raw titles whose start year parses as an integer.
SELECT * FROM title_basics WHERE TRY_CAST(NULLIF(regexp_extract(startYear, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) IS NOT NULL
