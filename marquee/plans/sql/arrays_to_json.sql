-- Cleaned people with lists as JSON text.
-- needs: clean_people
SELECT nconst, primaryName, to_json(primaryProfession) AS primaryProfession, to_json(knownForTitles) AS knownForTitles FROM clean_people
