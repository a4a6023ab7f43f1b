-- Cleaned ratings with movieRating named averageRating.
-- needs: clean_ratings
SELECT tconst, movieRating AS averageRating, numVotes FROM clean_ratings
