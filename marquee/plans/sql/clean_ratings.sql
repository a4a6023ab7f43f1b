-- Cleaned ratings: one row per tconst (null being one key).
SELECT tconst, TRY_CAST(NULLIF(regexp_extract(averageRating, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)) *$', 1), '') AS DOUBLE) AS movieRating, TRY_CAST(NULLIF(regexp_extract(numVotes, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) AS numVotes
FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY averageRating ASC NULLS FIRST, numVotes ASC NULLS FIRST) AS rn
    FROM title_ratings
    WHERE TRY_CAST(NULLIF(regexp_extract(averageRating, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)) *$', 1), '') AS DOUBLE) BETWEEN 0 AND 10 AND TRY_CAST(NULLIF(regexp_extract(numVotes, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) > 0
) WHERE rn = 1
