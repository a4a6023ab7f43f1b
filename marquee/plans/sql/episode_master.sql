-- Cleaned episodes with their series, titles and ratings.
-- needs: clean_episodes, clean_ratings
WITH names AS (
    SELECT tconst, array_to_string(list_transform(string_split(regexp_replace(lower(trim(min(primaryTitle), ' ')), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS name
    FROM title_basics WHERE tconst <> '' AND primaryTitle <> '' GROUP BY tconst
)
SELECT e.tconst AS episode_id, e.parentTconst AS series_id, s.name AS series_title, e.seasonNumber AS season, e.episodeNumber AS episode,
       t.name AS episode_title, r.movieRating AS rating, r.numVotes AS votes
FROM clean_episodes e LEFT JOIN names s ON s.tconst = e.parentTconst LEFT JOIN names t ON t.tconst = e.tconst LEFT JOIN clean_ratings r ON r.tconst = e.tconst
