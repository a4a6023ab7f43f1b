-- Raw titles released 1900-2025.
SELECT * FROM title_basics WHERE TRY_CAST(NULLIF(regexp_extract(startYear, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) BETWEEN 1900 AND 2025
