-- Cleaned crew with lists joined by commas.
-- needs: clean_crew
SELECT tconst, coalesce(array_to_string(directors, ','), '') AS directors, coalesce(array_to_string(writers, ','), '') AS writers FROM clean_crew
