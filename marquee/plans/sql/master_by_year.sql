-- The movie master with its integer release year.
-- needs: movie_master
SELECT *, TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) AS release_year FROM movie_master
