-- Rating summary per release year.
-- needs: movie_master
SELECT TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) AS year, count(*) AS movies, count(rating) AS rated, avg(CAST(rating AS DECIMAL(30,12))) AS avg_rating, CAST(coalesce(sum(CASE WHEN rating IS NOT NULL THEN votes END), 0) AS BIGINT) AS total_votes FROM movie_master GROUP BY 1
