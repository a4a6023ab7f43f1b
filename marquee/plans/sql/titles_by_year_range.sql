-- Movies released 2000-2010, newest first.
-- needs: clean_titles
SELECT primaryTitle, startYear FROM clean_titles
WHERE TRY_CAST(NULLIF(regexp_extract(startYear, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) BETWEEN 2000 AND 2010
ORDER BY TRY_CAST(NULLIF(regexp_extract(startYear, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) DESC, tconst
