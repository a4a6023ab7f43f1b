-- Rating summary per single genre.
-- needs: movie_master
SELECT genre, count(*) AS movies, count(rating) AS rated, avg(CAST(rating AS DECIMAL(30,12))) AS avg_rating, CAST(coalesce(sum(CASE WHEN rating IS NOT NULL THEN votes END), 0) AS BIGINT) AS total_votes FROM (SELECT unnest(CASE WHEN genres IS NULL OR genres = '' THEN [NULL::VARCHAR] ELSE list_distinct(list_filter(string_split(genres, ','), lambda x: x <> '')) END) AS genre, rating, votes FROM movie_master) GROUP BY genre
