-- Movies and rating summary per director.
-- needs: clean_titles, clean_crew, clean_ratings
SELECT d.director, count(*) AS movies, count(r.movieRating) AS rated, avg(CAST(r.movieRating AS DECIMAL(30,12))) AS avg_rating,
       CAST(coalesce(sum(r.numVotes), 0) AS BIGINT) AS total_votes
FROM (SELECT c.tconst, unnest(list_distinct(list_filter(c.directors, lambda x: x <> ''))) AS director
      FROM clean_crew c JOIN clean_titles t ON t.tconst = c.tconst) d
LEFT JOIN clean_ratings r ON r.tconst = d.tconst
GROUP BY d.director
