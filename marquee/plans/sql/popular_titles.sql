-- Movies with more than 10,000 votes and their rating.
-- needs: clean_titles, clean_ratings
SELECT t.primaryTitle, r.movieRating AS averageRating
FROM clean_titles t JOIN clean_ratings r ON r.tconst = t.tconst
WHERE r.numVotes > 10000
