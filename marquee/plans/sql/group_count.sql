-- Cleaned movies per whole genre string.
-- needs: clean_titles
SELECT genres, count(*) AS count FROM clean_titles GROUP BY genres
