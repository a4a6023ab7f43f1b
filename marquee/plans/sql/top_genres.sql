-- The ten most common whole genre strings.
-- needs: clean_titles
SELECT genres, count(*) AS count FROM clean_titles GROUP BY genres
ORDER BY count DESC, genres ASC NULLS FIRST LIMIT 10
