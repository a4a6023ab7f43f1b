-- The cleaned movies as stored.
-- needs: clean_titles
SELECT * FROM clean_titles
