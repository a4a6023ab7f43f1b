-- Cleaned movies, newest first.
-- needs: clean_titles
SELECT tconst, primaryTitle, startYear FROM clean_titles ORDER BY TRY_CAST(NULLIF(regexp_extract(startYear, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) DESC, tconst
