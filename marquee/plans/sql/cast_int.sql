-- Raw billing positions as integers.
SELECT tconst, nconst, ordering AS ordering_text, TRY_CAST(NULLIF(regexp_extract(ordering, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) AS ordering FROM title_principals
