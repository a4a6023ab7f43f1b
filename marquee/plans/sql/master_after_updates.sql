-- The movie master after all deliveries of titles and ratings; crew, leads and alternate titles are those of the first load.
-- needs: movies_after_updates, delivered_ratings, clean_ratings, clean_crew, clean_credits, clean_alternate_titles
WITH rated AS (
    SELECT tconst, arg_max(movieRating, loaded_at) AS rating, arg_max(numVotes, loaded_at) AS votes FROM delivered_ratings GROUP BY tconst
)
SELECT m.tconst AS movie_id, m.primaryTitle AS title, m.originalTitle AS original_title, m.startYear AS year, m.runtimeMinutes AS runtime, m.genres,
       (SELECT arg_min(title, (coalesce(ordering, -2147483648), title)) FROM clean_alternate_titles a WHERE a.titleId = m.tconst AND region = 'US') AS alternate_title,
       coalesce(d.rating, r.movieRating) AS rating, coalesce(d.votes, r.numVotes) AS votes,
       (SELECT arg_min(nconst, (coalesce(ordering, -2147483648), nconst)) FROM clean_credits p WHERE p.tconst = m.tconst AND category = 'actor') AS lead_actor,
       (SELECT arg_min(nconst, (coalesce(ordering, -2147483648), nconst)) FROM clean_credits p WHERE p.tconst = m.tconst AND category = 'actress') AS lead_actress,
       coalesce(array_to_string(c.directors, ','), '') AS directors
FROM movies_after_updates m
LEFT JOIN rated d ON d.tconst = m.tconst
LEFT JOIN clean_ratings r ON r.tconst = m.tconst
LEFT JOIN clean_crew c ON c.tconst = m.tconst
