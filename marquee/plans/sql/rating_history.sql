-- Periods of equal ratings per title.
-- needs: delivered_ratings
SELECT s.tconst, s.movieRating, s.loaded_at AS valid_from, s.next_start AS valid_to,
       (SELECT arg_max(d.numVotes, d.loaded_at) FROM delivered_ratings d
        WHERE d.tconst = s.tconst AND d.loaded_at >= s.loaded_at AND (s.next_start IS NULL OR d.loaded_at < s.next_start)) AS numVotes
FROM (
    SELECT *, lead(loaded_at) OVER (PARTITION BY tconst ORDER BY loaded_at) AS next_start
    FROM (SELECT *, lag(movieRating) OVER (PARTITION BY tconst ORDER BY loaded_at) AS before FROM delivered_ratings)
    WHERE before IS DISTINCT FROM movieRating
) s
