-- Rated movies per rating band and vote-count magnitude.
-- needs: movie_master
SELECT CAST(floor(rating) AS INTEGER) AS rating_band, CAST(length(CAST(votes AS VARCHAR)) - 1 AS INTEGER) AS votes_magnitude,
       count(*) AS movies, avg(CAST(rating AS DECIMAL(30,12))) AS avg_rating
FROM movie_master WHERE rating IS NOT NULL AND votes IS NOT NULL
GROUP BY 1, 2
