-- Movies per single genre.
-- needs: clean_titles
SELECT genre, count(*) AS movies FROM (SELECT unnest(CASE WHEN genres IS NULL OR genres = '' THEN [NULL::VARCHAR] ELSE list_distinct(list_filter(string_split(genres, ','), lambda x: x <> '')) END) AS genre FROM clean_titles) GROUP BY genre
