-- Cleaned movies each person is known for.
-- needs: clean_people, clean_titles
SELECT p.nconst, p.primaryName, t.tconst, t.primaryTitle AS title, t.startYear AS year
FROM (SELECT DISTINCT nconst, primaryName, unnest(knownForTitles) AS item FROM clean_people) p
JOIN clean_titles t ON t.tconst = p.item
