-- Raw average ratings as doubles.
SELECT tconst, averageRating AS rating_text, TRY_CAST(NULLIF(regexp_extract(averageRating, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)) *$', 1), '') AS DOUBLE) AS rating FROM title_ratings
