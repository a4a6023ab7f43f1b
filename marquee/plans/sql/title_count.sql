-- Number of cleaned movies.
-- needs: clean_titles
SELECT count(*) AS title_count FROM clean_titles
