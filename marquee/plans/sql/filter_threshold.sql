-- Raw ratings with a positive vote count.
SELECT * FROM title_ratings WHERE TRY_CAST(NULLIF(regexp_extract(numVotes, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) > 0
