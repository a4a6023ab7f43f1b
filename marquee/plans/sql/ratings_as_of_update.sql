-- The latest delivered rating not after each title update.
-- needs: delivered_ratings
SELECT u.update_id, u.tconst, u.loaded_at, r.movieRating, r.numVotes, r.loaded_at AS rated_at
FROM title_updates u ASOF LEFT JOIN delivered_ratings r ON u.tconst = r.tconst AND u.loaded_at >= r.loaded_at
