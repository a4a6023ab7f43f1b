-- Valid delivered ratings, typed: the highest update_id per title and load.
SELECT tconst, loaded_at, arg_max(rating, update_id) AS movieRating, arg_max(votes, update_id) AS numVotes
FROM (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(averageRating, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)) *$', 1), '') AS DOUBLE) AS rating,
           TRY_CAST(NULLIF(regexp_extract(numVotes, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) AS votes
    FROM rating_updates
) WHERE tconst <> '' AND rating BETWEEN 0 AND 10 AND votes > 0
GROUP BY tconst, loaded_at
