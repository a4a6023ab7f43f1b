-- Title updates with the valid ratings delivered 0 to 14 days after them.
SELECT t.update_id, r.update_id AS rating_update_id, t.tconst, t.loaded_at AS title_loaded_at, r.loaded_at AS rating_loaded_at, r.rating AS movieRating, r.votes AS numVotes
FROM title_updates t
JOIN (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(averageRating, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)) *$', 1), '') AS DOUBLE) AS rating,
           TRY_CAST(NULLIF(regexp_extract(numVotes, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) AS votes
    FROM rating_updates
) r ON r.tconst = t.tconst AND r.loaded_at BETWEEN t.loaded_at AND t.loaded_at + INTERVAL 14 DAYS
WHERE t.tconst <> '' AND r.rating BETWEEN 0 AND 10 AND r.votes > 0
