-- Cleaned credits naming an unknown title or person.
-- needs: clean_credits, clean_people
SELECT c.tconst, c.ordering, c.nconst, (t.tconst IS NULL) AS missing_title, (p.nconst IS NULL) AS missing_person
FROM clean_credits c
LEFT JOIN (SELECT DISTINCT tconst FROM title_basics WHERE tconst IS NOT NULL AND tconst <> '') t ON t.tconst = c.tconst
LEFT JOIN (SELECT DISTINCT nconst FROM clean_people) p ON p.nconst = c.nconst
WHERE t.tconst IS NULL OR p.nconst IS NULL
