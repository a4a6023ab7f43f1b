-- Cleaned ratings strictly above 8.
-- needs: clean_ratings
SELECT tconst, movieRating AS averageRating, numVotes FROM clean_ratings WHERE movieRating > 8
