-- Cleaned movies with a cleaned rating.
-- needs: clean_titles, clean_ratings
SELECT t.tconst, t.primaryTitle, r.movieRating, r.numVotes
FROM clean_titles t JOIN clean_ratings r ON r.tconst = t.tconst
